-- The curated crime table.
-- uses: crime_rows
SELECT code_geo, annee, coalesce(sum(nombre), 0) AS nb_faits_total,
    median(insee_pop) AS population_insee, count(DISTINCT indicateur) AS nb_indicateurs,
    round_even(nb_faits_total / nullif(population_insee, 0) * 1000 * 100, 0) / 100
        AS taux_delinquance
FROM crime_rows
WHERE usable
GROUP BY code_geo, annee
