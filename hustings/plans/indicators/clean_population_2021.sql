-- The curated population table of 2021.
-- uses: compact_census_rows
SELECT * EXCLUDE (row_id) FROM compact_census_rows
