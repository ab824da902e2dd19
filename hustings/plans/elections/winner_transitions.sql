-- Communes by their winners in consecutive elections.
-- uses: commune_bloc_shares
WITH moves AS (
    SELECT coalesce(a.annee, b.annee - 5) AS annee_from,
        coalesce(a.bloc_vainqueur, 'ABSENT') AS winner_from,
        coalesce(b.bloc_vainqueur, 'ABSENT') AS winner_to,
        count(*) AS n_communes
    FROM (FROM commune_bloc_shares WHERE annee < 2022) a
    FULL JOIN (FROM commune_bloc_shares WHERE annee > 2012) b
        ON b.code_geo = a.code_geo AND b.annee = a.annee + 5
    GROUP BY ALL
)
SELECT annee_from, annee_from + 5 AS annee_to, winner_from, winner_to, n_communes,
    n_communes / sum(n_communes) OVER (PARTITION BY annee_from, winner_from) AS share
FROM moves
