-- The curated crime table after a delivery has replaced its years.
-- uses: clean_crime, crime_file_load
WITH usable AS (
    SELECT *
    FROM crime_file_load
    WHERE code_geo IS NOT NULL AND annee IS NOT NULL
        AND (nombre IS NOT NULL OR taux_pour_mille IS NOT NULL)
    QUALIFY lower(est_diffuse) = 'diff' OR count(est_diffuse) OVER () = 0
), delivery AS (
    SELECT code_geo, annee, coalesce(sum(nombre), 0) AS nb_faits_total,
        median(insee_pop) AS population_insee, count(DISTINCT indicateur) AS nb_indicateurs,
        round_even(nb_faits_total / nullif(population_insee, 0) * 1000 * 100, 0) / 100
            AS taux_delinquance
    FROM usable
    GROUP BY code_geo, annee
)
SELECT *, 'delivery' AS origin FROM delivery
UNION ALL
SELECT *, 'initial' FROM clean_crime ANTI JOIN delivery USING (annee)
