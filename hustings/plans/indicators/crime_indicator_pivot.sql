-- The filled cells of the wide crime table.
-- uses: crime_by_kind
SELECT code_geo, annee, indicateur,
    trim(regexp_replace(lower(indicateur), '[^a-z0-9]+', '_', 'g'), '_') AS colonne, taux
FROM crime_by_kind
