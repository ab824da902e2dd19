-- The indicators of the communes that each bloc won.
-- uses: elections_with_indicators
SELECT annee, bloc_vainqueur, measure, count(*) AS n_communes, count(x) AS n_values,
    avg(x) AS mean_value, median(x) AS median_value, min(x) AS min_value, max(x) AS max_value
FROM elections_with_indicators
    UNPIVOT INCLUDE NULLS (x FOR measure IN (taux_chomage, population_mun, taux_delinquance))
GROUP BY ALL
