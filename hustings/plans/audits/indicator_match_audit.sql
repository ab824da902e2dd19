-- Election communes without an indicator, and indicator communes without an election.
-- uses: commune_candidate_votes, socio_indicators
WITH voting AS (
    SELECT DISTINCT annee, code_geo, true AS voted FROM commune_candidate_votes WHERE annee > 2012
), communes AS (
    FROM voting FULL JOIN socio_indicators USING (annee, code_geo)
)
SELECT annee, left(code_geo, -3) AS departement, measure, count(voted) AS n_communes,
    count(voted) FILTER (x IS NULL) AS n_missing,
    n_missing / nullif(n_communes, 0) * 100 AS pct_missing,
    count(x) FILTER (voted IS NULL) AS n_orphans
FROM communes
    UNPIVOT INCLUDE NULLS (x FOR measure IN (taux_chomage, population_mun, taux_delinquance))
GROUP BY annee, departement, measure
