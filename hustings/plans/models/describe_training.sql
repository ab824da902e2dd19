-- Statistics of every column of the training rows.
-- uses: labelled_rows
WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (row_id, code_geo, libelle_commune, bloc_vainqueur))::DOUBLE
    FROM labelled_rows
    WHERE annee = 2017
), texts AS (
    SELECT column_name, x, count(x) AS n
    FROM labelled_rows
        UNPIVOT INCLUDE NULLS (x FOR column_name IN (code_geo, libelle_commune, bloc_vainqueur))
    WHERE annee = 2017
    GROUP BY ALL
)
SELECT column_name, sum(n)::BIGINT AS n_values, nullif(count(x), 0) AS n_unique,
    first(x ORDER BY n DESC, x) AS top, nullif(max(n), 0) AS freq
FROM texts
GROUP BY column_name
UNION ALL BY NAME
SELECT column_name, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std,
    min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM numbers UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
