-- Each station's winning recount, and how many different recounts it has.
WITH recounts AS (
    SELECT DISTINCT update_id, saisi_le, code_bureau, inscrits, votants, exprimes,
        regexp_replace(code_departement, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS d,
        regexp_replace(code_commune, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS c,
        lpad(d, greatest(length(d), 2)::INT, '0') || right('000' || c, 3) AS code_geo,
        [nom, *COLUMNS('^unnamed_(30|37|44|51|58|65|72|79|86|93|100)$')] AS noms,
        [voix, *COLUMNS('^unnamed_(32|39|46|53|60|67|74|81|88|95|102)$')] AS votes
    FROM votes_2022_updates
)
SELECT * EXCLUDE (d, c), count(*) OVER (PARTITION BY code_geo, code_bureau) AS n_updates
FROM recounts
WHERE code_geo IS NOT NULL AND code_bureau IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY code_geo, code_bureau ORDER BY saisi_le DESC NULLS LAST, update_id DESC
) = 1
