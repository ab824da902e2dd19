-- Each commune's first row in each census.
-- uses: detailed_census_rows, compact_census_rows
SELECT annee, code_geo, population_municipale::DOUBLE AS residents,
    population_totale::DOUBLE AS population_tot
FROM (
    SELECT *, code_commune AS code_geo FROM detailed_census_rows
    UNION ALL BY NAME FROM compact_census_rows
)
QUALIFY row_number() OVER (PARTITION BY annee, code_geo ORDER BY row_id) = 1
