-- Key figures of the wide election table, per election.
-- uses: pivot_elections
WITH communes AS (
    SELECT annee, bloc_vainqueur,
        list_count([nom_cand1, nom_cand2, nom_cand3, nom_cand4, nom_cand5]) AS n_ranked,
        29 - list_count(list_value(UNPACK(COLUMNS(*)::VARCHAR))) AS n_null,
        list_sort([pct_centre, pct_divers, pct_droite, pct_gauche]) AS shares
    FROM pivot_elections
)
SELECT annee, count(*) AS n_communes, avg(n_ranked) AS mean_candidates,
    sum(n_null)::BIGINT AS n_null_cells,
    count(*) FILTER (bloc_vainqueur = 'CENTRE') AS won_centre,
    count(*) FILTER (bloc_vainqueur = 'DIVERS') AS won_divers,
    count(*) FILTER (bloc_vainqueur = 'DROITE') AS won_droite,
    count(*) FILTER (bloc_vainqueur = 'GAUCHE') AS won_gauche,
    count(*) FILTER (shares[3] = shares[4]) AS n_tied
FROM communes
GROUP BY annee
