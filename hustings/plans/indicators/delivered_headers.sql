-- The column names of each delivered file, and the place of its code column.
-- uses: delivered_fields
SELECT fichier, fields AS names,
    list_position([regexp_matches(f, '(?i)codgeo|cod_geo') FOR f IN fields], true) AS code_place
FROM delivered_fields
WHERE ligne = 0
