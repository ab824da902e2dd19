-- The header row of each 2011 and 2016 census sheet, with its cleaned names as a list.
WITH located AS (
    SELECT annee, departement,
        min(ligne) FILTER (
            regexp_matches(
                array_to_string(cellules, ' '), 'Code région|Code département|Nom de la commune'
            )
        ) AS marked
    FROM population_sheets
    WHERE annee IN (2011, 2016)
    GROUP BY ALL
), trimmed AS (
    SELECT l.annee, l.departement, coalesce(marked, 8) AS header_ligne, marked IS NOT NULL AS found,
        [regexp_replace(c, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') FOR c IN cellules] AS cells
    FROM located l
    LEFT JOIN population_sheets s
        ON (s.annee, s.departement, s.ligne) = (l.annee, l.departement, coalesce(marked, 8))
)
SELECT * EXCLUDE (cells),
    [coalesce(replace(replace(c, chr(10), ' '), chr(13), ''), '') FOR c IN cells] AS names
FROM trimmed
