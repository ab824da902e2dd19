-- The curated population table of 2011 and 2016.
-- uses: detailed_census_rows
SELECT * EXCLUDE (row_id) FROM detailed_census_rows
