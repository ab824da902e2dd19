-- The natural key of every row of the five large sources, and whether the row has a value.
-- uses: result_rows
WITH indicators AS (
    SELECT 'employment_obs' AS source, geo AS code, time_period AS annee,
        [geo_object, pcs, age, empsta_enq] AS categories,
        obs_value AS value, geo_object = 'COM' AS is_commune
    FROM employment_obs
    UNION ALL
    SELECT 'crime_obs', codgeo_2025, annee, [indicateur], nombre, true FROM crime_obs
), trimmed AS (
    SELECT * REPLACE (regexp_replace(code, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS code)
    FROM indicators
)
SELECT source, lpad(code, greatest(length(code), 5)::INT, '0') AS code_geo, annee, categories,
    coalesce(NOT isnan(value), false) AS has_value, is_commune
FROM trimmed
UNION ALL
SELECT 'votes_' || annee, code_geo, annee, if(annee = 2022, [code_bureau], []), true, true
FROM result_rows
