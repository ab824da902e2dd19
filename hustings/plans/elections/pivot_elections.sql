-- The wide election table.
-- uses: commune_candidate_votes, candidate_bloc_lookup, commune_bloc_shares
WITH ranked AS (
    SELECT annee, code_geo, libelle_commune, inscrits, abstentions, votants, exprimes,
        list(nom ORDER BY voix DESC, nom) AS n,
        list(round_even(voix / nullif(exprimes, 0) * 100 * 100, 0) / 100 ORDER BY voix DESC, nom)
            AS p,
        list(bloc ORDER BY voix DESC, nom) AS b
    FROM commune_candidate_votes JOIN candidate_bloc_lookup USING (nom)
    WHERE annee IN (2017, 2022)
    GROUP BY ALL
)
SELECT code_geo, '00' || right(code_geo, 3) AS code_commune, libelle_commune, annee,
    inscrits, abstentions, votants, exprimes,
    round_even(abstentions / nullif(inscrits, 0) * 100 * 100, 0) / 100 AS pct_abstention,
    n[1] AS nom_cand1, n[2] AS nom_cand2, n[3] AS nom_cand3, n[4] AS nom_cand4, n[5] AS nom_cand5,
    p[1] AS pct_cand1, p[2] AS pct_cand2, p[3] AS pct_cand3, p[4] AS pct_cand4, p[5] AS pct_cand5,
    b[1] AS bloc_cand1, b[2] AS bloc_cand2, b[3] AS bloc_cand3, b[4] AS bloc_cand4,
    b[5] AS bloc_cand5, pct_centre, pct_divers, pct_droite, pct_gauche, bloc_vainqueur
FROM ranked JOIN commune_bloc_shares USING (annee, code_geo, exprimes)
