-- The curated unemployment table.
-- uses: unemployment_pairs
SELECT * EXCLUDE (age, is_first)
FROM unemployment_pairs
WHERE age = 'Y15T64' AND annee IN (2016, 2022)
