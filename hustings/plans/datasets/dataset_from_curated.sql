-- The training and test sets, from the curated files alone.
-- uses: curated_cells
WITH lines AS (
    SELECT row_id, if(dossier = 'elections_2017', 2017, 2022) AS annee,
        trimmed['code_departement'] AS d,
        lpad(d, greatest(length(d), 2)::INT, '0') || right('000' || trimmed['code_commune'], 3)
            AS code_geo,
        if(annee = 2017, '', text['code_circonscription']) AS constituency,
        text['nom'] AS nom, text['libelle_commune'] AS libelle_commune, number
    FROM curated_cells
    WHERE dossier IN ('elections_2017', 'elections_2022')
), keyed AS (
    SELECT *, row_number() OVER (PARTITION BY annee, code_geo, constituency ORDER BY row_id) AS nth,
        number['voix'] AS voix, number['inscrits'] AS inscrits, number['votants'] AS votants,
        number['abstentions'] AS abstentions, number['exprimes'] AS exprimes
    FROM lines
    WHERE code_geo IS NOT NULL AND constituency IS NOT NULL AND nom IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY annee, code_geo, constituency, nom)
), turnout AS (
    SELECT annee, code_geo, arg_min_null(libelle_commune, row_id) AS libelle_commune,
        sum(coalesce(trunc(COLUMNS('inscrits|abstentions|votants|exprimes')), 0))::BIGINT
    FROM keyed
    WHERE nth = 1
    GROUP BY ALL
), folded AS (
    SELECT nom,
        regexp_replace(
            upper(regexp_replace(strip_accents(nom), '[^\x00-\x7F]', '', 'g')),
            '^[\s\v]+|[\s\v]+$', '', 'g'
        ) AS nom_norm
    FROM (SELECT nom FROM keyed UNION SELECT nom FROM candidate_parties)
), directory AS (
    SELECT nom_norm, arg_max(parti, row_id) AS parti
    FROM candidate_parties JOIN folded USING (nom)
    GROUP BY nom_norm
), candidates AS (
    SELECT annee, code_geo, nom, coalesce(bloc, 'DIVERS') AS bloc,
        sum(coalesce(trunc(voix), 0)) AS voix
    FROM keyed JOIN folded USING (nom)
    LEFT JOIN directory USING (nom_norm) LEFT JOIN party_blocs USING (parti)
    GROUP BY ALL
), communes AS (
    SELECT turnout.*, list(nom ORDER BY voix DESC, nom) AS n,
        list(bloc ORDER BY voix DESC, nom) AS b,
        list(round_even(voix / nullif(exprimes, 0) * 100 * 100, 0) / 100 ORDER BY voix DESC, nom)
            AS p,
        sum(if(bloc = 'CENTRE', voix, 0)) AS voix_centre,
        sum(if(bloc = 'DIVERS', voix, 0)) AS voix_divers,
        sum(if(bloc = 'DROITE', voix, 0)) AS voix_droite,
        sum(if(bloc = 'GAUCHE', voix, 0)) AS voix_gauche
    FROM candidates JOIN turnout USING (annee, code_geo)
    GROUP BY ALL
), figures AS (
    SELECT row_id, dossier, number,
        trimmed[if(dossier = 'population_2016', 'code_commune', 'code_geo')] AS c,
        lpad(c, greatest(length(c), 5)::INT, '0') AS code_geo,
        CASE dossier WHEN 'population_2016' THEN 2017 WHEN 'demographie_2021' THEN 2022
            ELSE CASE trunc(number['annee']) WHEN 2016 THEN 2017 WHEN 2022 THEN 2022 END
        END AS annee
    FROM curated_cells
), sources AS (
    SELECT annee, code_geo,
        arg_min(number, row_id) FILTER (dossier = 'chomage') AS jobs,
        arg_min(number, row_id) FILTER (dossier IN ('population_2016', 'demographie_2021')) AS census,
        arg_min(number, row_id) FILTER (dossier = 'delinquance') AS crime
    FROM figures
    GROUP BY ALL
), joined AS (
    SELECT code_geo, '00' || right(code_geo, 3) AS code_commune, libelle_commune, annee,
        inscrits, abstentions, votants, exprimes,
        round_even(abstentions / nullif(inscrits, 0) * 100 * 100, 0) / 100 AS pct_abstention,
        n[1] AS nom_cand1, n[2] AS nom_cand2, n[3] AS nom_cand3, n[4] AS nom_cand4,
        n[5] AS nom_cand5, p[1] AS pct_cand1, p[2] AS pct_cand2, p[3] AS pct_cand3,
        p[4] AS pct_cand4, p[5] AS pct_cand5, b[1] AS bloc_cand1, b[2] AS bloc_cand2,
        b[3] AS bloc_cand3, b[4] AS bloc_cand4, b[5] AS bloc_cand5,
        coalesce(round_even(COLUMNS('voix_(.*)') / nullif(exprimes, 0) * 100 * 100, 0) / 100, 0)
            AS "pct_\1",
        jobs['taux_chomage'] AS taux_chomage, jobs['nb_chomeurs'] AS nb_chomeurs,
        jobs['nb_actifs'] AS nb_actifs, census['population_municipale'] AS population_mun,
        census['population_totale'] AS population_tot,
        crime['taux_delinquance'] AS taux_delinquance, crime['nb_faits_total'] AS nb_faits_total,
        trunc(crime['nb_indicateurs'])::BIGINT AS nb_indicateurs
    FROM communes LEFT JOIN sources USING (annee, code_geo)
)
SELECT code_geo, code_commune, libelle_commune, annee,
    inscrits, abstentions, votants, exprimes, pct_abstention,
    coalesce(COLUMNS('nom_cand.'), 'ABSENT'),
    coalesce(COLUMNS('pct_cand.'), 0),
    coalesce(COLUMNS('bloc_cand.'), 'ABSENT'),
    pct_centre, pct_divers, pct_droite, pct_gauche,
    CASE greatest(pct_centre, pct_divers, pct_droite, pct_gauche)
        WHEN pct_centre THEN 'CENTRE' WHEN pct_divers THEN 'DIVERS'
        WHEN pct_droite THEN 'DROITE' ELSE 'GAUCHE'
    END AS bloc_vainqueur,
    coalesce(
        COLUMNS('taux_|population_|nb_(chomeurs|actifs|faits)'),
        median(COLUMNS('taux_|population_|nb_(chomeurs|actifs|faits)')) OVER (PARTITION BY annee)
    ),
    nb_indicateurs,
    list_position(['GAUCHE', 'CENTRE', 'DROITE', 'DIVERS'], bloc_vainqueur) - 1
        AS bloc_vainqueur_encoded
FROM joined
