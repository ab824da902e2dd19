-- The five highest rates per department, year and kind of offence.
-- uses: crime_by_kind
SELECT left(code_geo, -3) AS departement, annee, indicateur,
    row_number() OVER (PARTITION BY departement, annee, indicateur ORDER BY taux DESC, code_geo)
        ::INT AS rang,
    code_geo, taux
FROM crime_by_kind
QUALIFY rang <= 5
