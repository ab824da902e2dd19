-- Each commune's first labelled row per year.
-- uses: labelled_rows
SELECT *
FROM labelled_rows
QUALIFY row_number() OVER (PARTITION BY annee, code_geo ORDER BY row_id) = 1
