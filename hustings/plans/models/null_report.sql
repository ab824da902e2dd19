-- The columns with missing values, per year.
-- uses: null_columns
WITH counts AS (
    SELECT annee, column_name, count(*) AS n_null
    FROM (SELECT annee, unnest(names) AS column_name FROM null_columns)
    GROUP BY ALL
)
SELECT annee, column_name, n_null, round_even(n_null / n_rows * 100 * 100, 0) / 100 AS pct_null,
    row_number() OVER (PARTITION BY annee ORDER BY pct_null DESC, column_name)::INT AS rang
FROM counts JOIN (SELECT annee, count(*) AS n_rows FROM null_columns GROUP BY annee) USING (annee)
