-- Each commune through three censuses.
-- uses: first_census_rows
SELECT code_geo, a.residents AS pop_2011, b.residents AS pop_2016, c.residents AS pop_2021,
    (c.residents - a.residents) / nullif(a.residents, 0) * 100 AS growth_pct,
    CASE WHEN c.annee IS NULL THEN 'vanished' WHEN a.annee IS NULL THEN 'appeared'
        WHEN b.annee IS NULL THEN 'gap' ELSE 'stable'
    END AS status
FROM (FROM first_census_rows WHERE annee = 2011) a
FULL JOIN (FROM first_census_rows WHERE annee = 2016) b USING (code_geo)
FULL JOIN (FROM first_census_rows WHERE annee = 2021) c USING (code_geo)
