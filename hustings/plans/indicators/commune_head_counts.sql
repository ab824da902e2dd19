-- The employment rows that count all occupations of a commune, numbered within their category.
WITH trimmed AS (
    SELECT *, regexp_replace(geo, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS code
    FROM employment_obs
    WHERE geo IS NOT NULL AND geo_object = 'COM' AND pcs = '_T'
)
SELECT lpad(code, greatest(length(code), 5)::INT, '0') AS code_geo, time_period AS annee,
    age, empsta_enq AS status, if(isnan(obs_value), NULL, obs_value) AS people,
    row_number() OVER (PARTITION BY code_geo, annee, age, status ORDER BY row_id) AS nth
FROM trimmed
