-- The leading candidate, bloc shares and winning bloc of every polling station row.
-- uses: result_rows, candidate_lines, candidate_bloc_lookup
WITH sums AS (
    SELECT row_id, first(nom ORDER BY coalesce(voix, 0) DESC, nom) AS nom_cand1,
        sum(voix) FILTER (bloc = 'CENTRE') AS voix_centre,
        sum(voix) FILTER (bloc = 'DIVERS') AS voix_divers,
        sum(voix) FILTER (bloc = 'DROITE') AS voix_droite,
        sum(voix) FILTER (bloc = 'GAUCHE') AS voix_gauche
    FROM candidate_lines JOIN candidate_bloc_lookup USING (nom)
    WHERE annee = 2022
    GROUP BY row_id
), shares AS (
    SELECT row_id, code_geo, code_bureau, nom_cand1,
        coalesce(round_even(COLUMNS('^voix_(.*)') / nullif(exprimes, 0) * 100 * 100, 0) / 100, 0)
            AS "pct_\1"
    FROM result_rows LEFT JOIN sums USING (row_id)
    WHERE annee = 2022
)
SELECT *,
    CASE greatest(pct_centre, pct_divers, pct_droite, pct_gauche)
        WHEN pct_centre THEN 'CENTRE' WHEN pct_divers THEN 'DIVERS'
        WHEN pct_droite THEN 'DROITE' ELSE 'GAUCHE'
    END AS bloc_vainqueur
FROM shares
