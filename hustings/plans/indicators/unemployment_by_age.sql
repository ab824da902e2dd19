-- Unemployment per department, year and age band.
-- uses: unemployment_pairs
SELECT left(code_geo, -3) AS departement, annee, age, count(*) AS n_communes,
    sum(nb_chomeurs) AS nb_chomeurs, sum(nb_actifs) AS nb_actifs,
    sum(nb_chomeurs) / nullif(sum(nb_actifs), 0) * 100 AS taux_chomage
FROM unemployment_pairs
WHERE is_first AND nb_chomeurs IS NOT NULL AND nb_actifs IS NOT NULL
GROUP BY ALL
