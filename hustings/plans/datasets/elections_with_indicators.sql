-- The wide election table with each commune's indicators, nothing filled.
-- uses: pivot_elections, socio_indicators
SELECT * FROM pivot_elections LEFT JOIN socio_indicators USING (annee, code_geo)
