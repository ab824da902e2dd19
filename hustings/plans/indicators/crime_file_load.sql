-- The delivered lines that can be loaded.
-- uses: delivered_fields, delivered_headers
WITH complete AS (
    SELECT fichier, ligne, names, code_place, [if(f IN ('', 'NA'), NULL, f) FOR f IN fields] AS v
    FROM delivered_fields JOIN delivered_headers USING (fichier)
    WHERE ligne > 0 AND code_place IS NOT NULL AND len(fields) = len(names)
), named AS (
    SELECT fichier, ligne,
        regexp_replace(v[code_place], '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS code_geo,
        v[list_position(names, 'annee')] AS annee,
        v[list_position(names, 'indicateur')] AS indicateur,
        v[list_position(names, 'unite_de_compte')] AS unite_de_compte,
        v[list_position(names, 'nombre')] AS nombre,
        v[list_position(names, 'taux_pour_mille')] AS taux_pour_mille,
        v[list_position(names, 'est_diffuse')] AS est_diffuse,
        v[list_position(names, 'insee_pop')] AS insee_pop
    FROM complete
)
SELECT * REPLACE (
    lpad(code_geo, greatest(length(code_geo), 5)::INT, '0') AS code_geo,
    TRY_CAST(annee AS INT) AS annee,
    TRY_CAST(nombre AS DOUBLE) AS nombre,
    TRY_CAST(insee_pop AS DOUBLE) AS insee_pop
)
FROM named
WHERE regexp_full_match(annee, '\d{1,4}') IS NOT false
    AND regexp_full_match(nombre, '-?\d+(\.\d+)?') IS NOT false
    AND regexp_full_match(insee_pop, '-?\d+(\.\d+)?') IS NOT false
