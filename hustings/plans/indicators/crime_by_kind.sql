-- Cases, population and rate per commune, year and kind of offence.
-- uses: crime_rows
SELECT code_geo, annee, indicateur, coalesce(sum(nombre), 0) AS faits,
    median(insee_pop) AS population, round_even(faits / population * 1000 * 100, 0) / 100 AS taux
FROM crime_rows
WHERE usable AND indicateur IS NOT NULL
GROUP BY code_geo, annee, indicateur
HAVING population <> 0
