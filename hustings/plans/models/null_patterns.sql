-- The sets of columns that are null together, per year.
-- uses: null_columns
SELECT annee, coalesce(array_to_string(names, ','), '') AS pattern, len(names)::INT AS n_columns,
    count(*) AS n_rows, min(row_id) AS first_row_id
FROM null_columns
GROUP BY ALL
