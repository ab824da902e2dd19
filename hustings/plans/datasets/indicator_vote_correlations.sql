-- The correlation of each indicator with each outcome, per election and department.
-- uses: elections_with_indicators
WITH measures AS (
    FROM elections_with_indicators
        UNPIVOT INCLUDE NULLS (x FOR measure IN (taux_chomage, population_mun, taux_delinquance))
)
SELECT annee, left(code_geo, -3) AS departement, measure, outcome, count(x + y) AS n_communes,
    CASE WHEN count(DISTINCT x) FILTER (y IS NOT NULL) > 1
            AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1
        THEN corr(x, y)
    END AS correlation
FROM measures UNPIVOT INCLUDE NULLS (
    y FOR outcome IN (pct_centre, pct_divers, pct_droite, pct_gauche, pct_abstention)
)
GROUP BY ALL
