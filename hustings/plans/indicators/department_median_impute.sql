-- Every indicator of every commune, filled from its department or else its election.
-- uses: socio_indicators
WITH medians AS (
    SELECT annee, code_geo, measure, given,
        median(given) OVER (PARTITION BY annee, measure, left(code_geo, -3)) AS department,
        median(given) OVER (PARTITION BY annee, measure) AS overall
    FROM socio_indicators UNPIVOT INCLUDE NULLS (given FOR measure IN (
        taux_chomage, nb_chomeurs, nb_actifs, population_mun, population_tot,
        taux_delinquance, nb_faits_total
    ))
)
SELECT annee, code_geo, measure, coalesce(given, department, overall) AS value,
    CASE WHEN given IS NOT NULL THEN 'given' WHEN department IS NOT NULL THEN 'department'
        WHEN overall IS NOT NULL THEN 'overall' ELSE 'none'
    END AS origin
FROM medians
