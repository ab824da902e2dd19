-- Repeated natural keys per source.
-- uses: source_keys
WITH sources (source) AS (
    VALUES ('votes_2012'), ('votes_2017'), ('votes_2022'), ('employment_obs'), ('crime_obs')
), sizes AS (
    SELECT source, count(*) AS n,
        code_geo IS NOT NULL AND annee IS NOT NULL AND list_count(categories) = len(categories)
            AS complete
    FROM source_keys
    GROUP BY source, code_geo, annee, categories
)
SELECT source, coalesce(sum(n), 0)::BIGINT AS n_rows,
    coalesce(sum(n) FILTER (NOT complete), 0)::BIGINT AS n_null_key,
    count(*) FILTER (complete) AS n_keys, count(*) FILTER (complete AND n > 1) AS n_repeated_keys,
    n_rows - n_null_key - n_keys AS n_surplus
FROM sources LEFT JOIN sizes USING (source)
GROUP BY source
