-- The rows of every stage's table, and the run that finishes it when the first stops after three.
-- uses: clean_votes_2012, clean_votes_2017, clean_votes_2022, clean_population_2011_2016
-- uses: clean_population_2021, clean_unemployment, clean_crime
-- uses: pivot_elections, build_model_dataset
SELECT 'clean_votes_2012' AS stage, 1 AS finished_in_run, count(*) AS n_rows FROM clean_votes_2012
UNION ALL SELECT 'clean_votes_2017', 1, count(*) FROM clean_votes_2017
UNION ALL SELECT 'clean_votes_2022', 1, count(*) FROM clean_votes_2022
UNION ALL SELECT 'clean_population_2011_2016', 2, count(*) FROM clean_population_2011_2016
UNION ALL SELECT 'clean_population_2021', 2, count(*) FROM clean_population_2021
UNION ALL SELECT 'clean_unemployment', 2, count(*) FROM clean_unemployment
UNION ALL SELECT 'clean_crime', 2, count(*) FROM clean_crime
UNION ALL SELECT 'pivot_elections', 2, count(*) FROM pivot_elections
UNION ALL SELECT 'build_model_dataset', 2, count(*) FROM build_model_dataset
