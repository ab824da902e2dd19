-- The crime rows of 2016 and 2022 that have a commune, marked by the filters that they pass.
WITH trimmed AS (
    SELECT annee, indicateur, unite_de_compte, taux_pour_mille, est_diffuse,
        if(isnan(nombre), NULL, nombre) AS nombre,
        if(isnan(insee_pop), NULL, insee_pop) AS insee_pop,
        regexp_replace(codgeo_2025, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS code
    FROM crime_obs
    WHERE annee IN (2016, 2022) AND codgeo_2025 IS NOT NULL
)
SELECT * EXCLUDE (code), lpad(code, greatest(length(code), 5)::INT, '0') AS code_geo,
    nombre IS NOT NULL OR taux_pour_mille IS NOT NULL AS has_figures,
    has_figures AND (
        lower(est_diffuse) = 'diff' OR count(est_diffuse) FILTER (has_figures) OVER () = 0
    ) AS usable
FROM trimmed
