-- The 2017 election with census and unemployment columns, gaps filled with means.
-- uses: pivot_elections, detailed_census_rows, unemployment_pairs
WITH population AS (
    SELECT code_commune AS code_geo, code_commune AS code_commune_y,
        libelle_commune AS libelle_commune_y,
        * EXCLUDE (code_commune, libelle_commune, annee, row_id)
    FROM detailed_census_rows
    WHERE annee = 2016
    QUALIFY row_number() OVER (PARTITION BY code_commune ORDER BY row_id) = 1
), unemployment AS (
    SELECT code_geo, nb_chomeurs, nb_actifs, taux_chomage
    FROM unemployment_pairs
    WHERE is_first AND age = 'Y15T64' AND annee = 2016
)
SELECT code_geo, code_commune AS code_commune_x, libelle_commune AS libelle_commune_x, annee,
    inscrits, abstentions, votants, exprimes,
    coalesce(pct_abstention, avg(pct_abstention) OVER ()) AS pct_abstention,
    COLUMNS('nom_cand.'),
    coalesce(COLUMNS('pct_cand.'), avg(COLUMNS('pct_cand.')) OVER ()),
    COLUMNS('bloc_cand.'),
    pct_centre, pct_divers, pct_droite, pct_gauche, bloc_vainqueur,
    code_commune_y, libelle_commune_y, code_region, code_departement,
    code_arrondissement, code_canton,
    coalesce(COLUMNS('population_|nb_|taux_'), avg(COLUMNS('population_|nb_|taux_')) OVER ())
FROM pivot_elections LEFT JOIN population USING (code_geo) LEFT JOIN unemployment USING (code_geo)
WHERE annee = 2017
