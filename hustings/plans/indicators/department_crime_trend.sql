-- Crime per department and kind of offence, over communes published in both years.
-- uses: crime_by_kind
SELECT left(code_geo, -3) AS departement, indicateur, count(*) AS n_communes,
    sum(a.faits) AS faits_2016, sum(b.faits) AS faits_2022,
    faits_2016 / nullif(sum(a.population), 0) * 1000 AS taux_2016,
    faits_2022 / nullif(sum(b.population), 0) * 1000 AS taux_2022,
    taux_2022 / nullif(taux_2016, 0) AS ratio
FROM crime_by_kind a JOIN crime_by_kind b USING (code_geo, indicateur)
WHERE a.annee = 2016 AND b.annee = 2022
GROUP BY departement, indicateur
