-- The communes of the 2021 sheets, with their source rows.
WITH places AS (
    SELECT departement,
        list_position([c ILIKE '%code%' AND c ILIKE '%commune%' FOR c IN cellules], true) AS code,
        list_position([c ILIKE '%nom%' AND c ILIKE '%commune%' FOR c IN cellules], true) AS nom,
        list_position([c ILIKE '%municipale%' FOR c IN cellules], true) AS municipale,
        list_position([c ILIKE '%totale%' FOR c IN cellules], true) AS totale
    FROM population_sheets
    WHERE annee = 2021 AND ligne = 7
), below AS (
    SELECT *,
        [regexp_replace(c, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') FOR c IN cellules] AS trimmed
    FROM population_sheets JOIN places USING (departement)
    WHERE annee = 2021 AND ligne > 7 AND code + nom + municipale + totale IS NOT NULL
), cells AS (
    SELECT row_id, annee, departement, trimmed[code] AS c, cellules[nom] AS libelle_commune,
        regexp_replace(trimmed[municipale], '[ \xA0]', '', 'g') AS population_municipale,
        regexp_replace(trimmed[totale], '[ \xA0]', '', 'g') AS population_totale
    FROM below
)
SELECT departement || lpad(c, greatest(length(c), 3)::INT, '0') AS code_geo,
    lpad(c, greatest(length(c), 3)::INT, '0') AS code_commune, libelle_commune,
    CASE WHEN regexp_full_match(COLUMNS('population_.*'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN TRY_CAST(trunc(TRY_CAST(COLUMNS('population_.*') AS DOUBLE)) AS BIGINT)
    END,
    annee, row_id
FROM cells
WHERE c IS NOT NULL
