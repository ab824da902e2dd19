-- The accepted lines of the curated files, with their texts and numbers by column name.
WITH split AS (
    SELECT row_id, dossier, fichier, ligne,
        [
            if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(texte || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields
    FROM curated_lines
    WHERE regexp_full_match(texte || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),)*')
), accepted AS (
    SELECT line.row_id, line.dossier, header.fields AS names,
        [if(f IN ('', 'NA'), NULL, f) FOR f IN line.fields] AS cells,
        [regexp_replace(c, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') FOR c IN cells] AS bare
    FROM split line JOIN split header USING (fichier)
    WHERE header.ligne = 0 AND line.ligne > 0 AND len(line.fields) = len(header.fields)
)
SELECT row_id, dossier, map(names, cells) AS text, map(names, bare) AS trimmed,
    map(names, [
        if(regexp_full_match(c, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(c AS DOUBLE), NULL)
        FOR c IN bare
    ]) AS number
FROM accepted
