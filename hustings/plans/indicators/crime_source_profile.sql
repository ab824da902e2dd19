-- How often each label, unit and flag occurs.
-- uses: crime_rows
SELECT column_name, value, count(*) AS n_rows, count(*) - count(nombre) AS n_null_nombre,
    count(*) - count(taux_pour_mille) AS n_null_taux,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INT AS rang
FROM crime_rows UNPIVOT (value FOR column_name IN (indicateur, est_diffuse, unite_de_compte))
GROUP BY column_name, value
