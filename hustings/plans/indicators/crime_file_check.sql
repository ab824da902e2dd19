-- Each delivered file's code column and line counts.
-- uses: delivered_headers, crime_file_load
WITH counts AS (
    SELECT fichier, count(*) FILTER (l.ligne > 0) AS n_lines, count(a.ligne) AS n_accepted
    FROM crime_lines l LEFT JOIN crime_file_load a USING (fichier, ligne)
    GROUP BY fichier
)
SELECT fichier, len(names)::INT AS n_columns, names[code_place] AS code_column,
    n_lines, n_accepted, n_lines - n_accepted AS n_rejected,
    CASE WHEN code_column IS NULL THEN 'no_code_column' WHEN n_lines = 0 THEN 'empty'
        WHEN n_rejected > 0 THEN 'has_rejects' ELSE 'ok'
    END AS status
FROM counts LEFT JOIN delivered_headers USING (fichier)
