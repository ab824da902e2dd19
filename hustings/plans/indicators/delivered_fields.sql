-- The fields of every delivered line, without their quotes; null where the quoting is broken.
WITH decoded AS (
    SELECT fichier, ligne,
        concat(
            array_to_string(
                [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(octets), '..')], ''
            ),
            ';'
        ) AS line
    FROM crime_lines
)
SELECT fichier, ligne,
    CASE WHEN regexp_full_match(line, '(("([^"]|"")*"|[^";]*);)+') THEN [
        if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(line, '("([^"]|"")*"|[^";]*);', 1)
    ] END AS fields
FROM decoded
