-- Each department's leading bloc once all stations have reported.
-- uses: result_rows, candidate_lines, candidate_bloc_lookup
WITH stations AS (
    SELECT departement, count(*) AS n_rows
    FROM result_rows
    WHERE annee = 2022 AND departement IS NOT NULL
    GROUP BY departement
), sums AS (
    SELECT departement, n_rows,
        coalesce(sum(voix) FILTER (bloc = 'CENTRE'), 0)::BIGINT AS voix_centre,
        coalesce(sum(voix) FILTER (bloc = 'DIVERS'), 0)::BIGINT AS voix_divers,
        coalesce(sum(voix) FILTER (bloc = 'DROITE'), 0)::BIGINT AS voix_droite,
        coalesce(sum(voix) FILTER (bloc = 'GAUCHE'), 0)::BIGINT AS voix_gauche,
        list_sort([voix_centre, voix_divers, voix_droite, voix_gauche]) AS ascending
    FROM stations
    LEFT JOIN (FROM candidate_lines WHERE annee = 2022) USING (departement)
    LEFT JOIN candidate_bloc_lookup USING (nom)
    GROUP BY departement, n_rows
)
SELECT * EXCLUDE (ascending),
    CASE ascending[4]
        WHEN voix_centre THEN 'CENTRE' WHEN voix_divers THEN 'DIVERS'
        WHEN voix_droite THEN 'DROITE' ELSE 'GAUCHE'
    END AS leader,
    ascending[4] - ascending[3] AS lead_votes
FROM sums
