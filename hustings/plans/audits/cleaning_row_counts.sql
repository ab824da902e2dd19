-- The rows left after each step of the three large cleaning jobs.
-- uses: station_votes_long, clean_votes_2022, commune_head_counts, clean_unemployment
-- uses: crime_rows, clean_crime
WITH keyed AS (
    FROM station_votes_long l JOIN votes_2022 v USING (row_id)
    WHERE code_departement || libelle_departement || code_circonscription
        || libelle_circonscription || code_commune || libelle_commune
        || l.prenom || l.sexe || l.numero_panneau IS NOT NULL
), headline AS (
    FROM commune_head_counts WHERE age = 'Y15T64' AND annee IN (2016, 2022)
)
SELECT 'clean_votes_2022' AS job, 'read' AS step, count(*) AS n_rows FROM votes_2022
UNION ALL SELECT 'clean_votes_2022', 'unfolded', count(*) FROM station_votes_long
UNION ALL SELECT 'clean_votes_2022', 'keyed', count(*) FROM keyed
UNION ALL SELECT 'clean_votes_2022', 'written', count(*) FROM clean_votes_2022
UNION ALL SELECT 'clean_unemployment', 'read', count(*) FROM employment_obs
UNION ALL SELECT 'clean_unemployment', 'filtered', count(*) FROM headline
UNION ALL SELECT 'clean_unemployment', 'unemployed', count(*) FROM headline WHERE status = '2'
UNION ALL SELECT 'clean_unemployment', 'active', count(*) FROM headline WHERE status = '1T2'
UNION ALL SELECT 'clean_unemployment', 'written', count(*) FROM clean_unemployment
UNION ALL SELECT 'clean_crime', 'read', count(*) FROM crime_obs
UNION ALL SELECT 'clean_crime', 'filtered', count(*) FROM crime_rows
UNION ALL SELECT 'clean_crime', 'with_figures', count(*) FROM crime_rows WHERE has_figures
UNION ALL SELECT 'clean_crime', 'published', count(*) FROM crime_rows WHERE usable
UNION ALL SELECT 'clean_crime', 'written', count(*) FROM clean_crime
