-- The years that the employment and crime sources cover.
-- uses: source_keys
WITH years AS (
    SELECT annee FROM source_keys WHERE source NOT LIKE 'votes%' AND annee IS NOT NULL
    UNION SELECT unnest([2016, 2021, 2022])
), wanted AS (
    SELECT unnest(['employment_obs', 'crime_obs']) AS source, annee FROM years
)
SELECT source, annee, count(has_value) AS n_rows, count(*) FILTER (has_value) AS n_with_value,
    count(DISTINCT code_geo) FILTER (has_value AND is_commune) AS n_communes,
    n_communes > 0 AS usable
FROM wanted LEFT JOIN source_keys USING (source, annee)
GROUP BY source, annee
