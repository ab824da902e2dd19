-- The main measure of each curated indicator table, per year.
-- uses: clean_unemployment, clean_crime, clean_population_2011_2016, clean_population_2021
WITH measured (measure, annee, code, x) AS (
    SELECT 'taux_chomage', annee, code_geo, taux_chomage FROM clean_unemployment
    UNION ALL SELECT 'taux_delinquance', annee, code_geo, taux_delinquance FROM clean_crime
    UNION ALL SELECT 'population_municipale', annee, code_commune, population_municipale
    FROM clean_population_2011_2016
    UNION ALL SELECT 'population_municipale', annee, code_geo, population_municipale
    FROM clean_population_2021
)
SELECT measure, annee, count(*) AS n_rows, count(DISTINCT code) AS n_communes,
    count(*) - count(x) AS n_null, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
    median(x) AS median_value, sum(x) AS sum_value
FROM measured
GROUP BY ALL
