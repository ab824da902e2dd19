-- Unemployment, population and crime per election and commune.
-- uses: unemployment_pairs, first_census_rows, clean_crime
WITH unemployment AS (
    SELECT if(annee = 2016, 2017, 2022) AS annee, code_geo, taux_chomage, nb_chomeurs, nb_actifs
    FROM unemployment_pairs
    WHERE is_first AND age = 'Y15T64' AND annee IN (2016, 2022)
), population AS (
    SELECT annee + 1 AS annee, code_geo, residents AS population_mun, population_tot
    FROM first_census_rows
    WHERE annee IN (2016, 2021)
), crime AS (
    SELECT if(annee = 2016, 2017, 2022) AS annee, code_geo,
        taux_delinquance, nb_faits_total, nb_indicateurs
    FROM clean_crime
)
SELECT *
FROM unemployment
FULL JOIN population USING (annee, code_geo)
FULL JOIN crime USING (annee, code_geo)
