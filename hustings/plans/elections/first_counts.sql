-- Each station's first row.
-- uses: result_rows
SELECT *
FROM result_rows
WHERE code_geo IS NOT NULL AND code_bureau IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code_geo, code_bureau ORDER BY row_id) = 1
