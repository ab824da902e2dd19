-- The model inputs, gaps filled with training means.
-- uses: distinct_communes
SELECT *
FROM (
    SELECT row_id, annee, code_geo,
        coalesce(
            COLUMNS('inscrits|abstentions|votants|exprimes|pct_|taux_|population_'),
            avg(COLUMNS('inscrits|abstentions|votants|exprimes|pct_|taux_|population_'))
                FILTER (annee = 2017) OVER ()
        ),
        bloc_vainqueur
    FROM distinct_communes
)
WHERE bloc_vainqueur IS NOT NULL
