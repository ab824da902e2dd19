-- The wide crime table, with its column names and rates as two lists.
-- uses: crime_indicator_pivot
WITH labels AS (
    SELECT indicateur,
        if(
            colonne IN ('', 'code_geo', 'annee') OR count(*) OVER (PARTITION BY colonne) > 1,
            colonne || '__' || row_number() OVER (PARTITION BY colonne ORDER BY indicateur),
            colonne
        ) AS name
    FROM (SELECT DISTINCT indicateur, colonne FROM crime_indicator_pivot)
)
SELECT code_geo, annee,
    list(name ORDER BY indicateur) AS colonnes, list(taux ORDER BY indicateur) AS taux
FROM (SELECT DISTINCT code_geo, annee FROM crime_indicator_pivot)
CROSS JOIN labels
LEFT JOIN crime_indicator_pivot USING (code_geo, annee, indicateur)
GROUP BY ALL
