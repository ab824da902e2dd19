-- One row per result row and named block.
-- uses: result_rows
SELECT *
FROM (SELECT * EXCLUDE (noms, votes), unnest(noms) AS nom, unnest(votes) AS voix FROM result_rows)
WHERE nom IS NOT NULL
