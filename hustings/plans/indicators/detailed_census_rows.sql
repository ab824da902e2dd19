-- The communes of the 2011 and 2016 sheets, with their source rows.
-- uses: sheet_headers
WITH below AS (
    SELECT row_id, annee, names, cellules,
        [regexp_replace(c, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') FOR c IN cellules] AS trimmed
    FROM population_sheets JOIN sheet_headers USING (annee, departement)
    WHERE ligne > header_ligne
), cells AS (
    SELECT row_id, annee,
        trimmed[list_position(names, 'Code département')] AS d,
        trimmed[list_position(names, 'Code commune')] AS c,
        cellules[list_position(names, 'Nom de la commune')] AS libelle_commune,
        cellules[list_position(names, 'Code région')] AS code_region,
        cellules[list_position(names, 'Code arrondissement')] AS code_arrondissement,
        cellules[list_position(names, 'Code canton')] AS code_canton,
        trimmed[list_position(names, 'Population municipale')] AS population_municipale,
        trimmed[list_position(names, 'Population comptée à part')] AS population_comptee_a_part,
        trimmed[list_position(names, 'Population totale')] AS population_totale
    FROM below
)
SELECT lpad(d, greatest(length(d), 2)::INT, '0') || lpad(c, greatest(length(c), 3)::INT, '0')
        AS code_commune,
    libelle_commune, code_region, lpad(d, greatest(length(d), 2)::INT, '0') AS code_departement,
    code_arrondissement, code_canton,
    CASE WHEN regexp_full_match(COLUMNS('population_.*'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(TRY_CAST(COLUMNS('population_.*') AS DOUBLE))
        THEN TRY_CAST(COLUMNS('population_.*') AS DOUBLE)
    END,
    annee, row_id
FROM cells
WHERE d IS NOT NULL AND c IS NOT NULL AND libelle_commune IS NOT NULL
