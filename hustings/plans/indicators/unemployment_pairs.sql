-- Every pairing of an unemployed and an active row of one commune, year and age band.
-- uses: commune_head_counts
SELECT code_geo, annee, age, u.nth = 1 AND a.nth = 1 AS is_first,
    u.people AS nb_chomeurs, a.people AS nb_actifs,
    round_even(u.people / nullif(a.people, 0) * 100 * 100, 0) / 100 AS taux_chomage
FROM commune_head_counts u JOIN commune_head_counts a USING (code_geo, annee, age)
WHERE u.status = '2' AND a.status = '1T2'
