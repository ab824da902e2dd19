-- The three curated vote tables as one history.
-- uses: clean_votes_2012, clean_votes_2017, clean_votes_2022
SELECT annee, tour, code_departement, code_circonscription, code_commune, libelle_commune,
    inscrits, abstentions, votants, blancs, nuls, blancs_nuls, exprimes,
    numero_panneau, sexe, nom, prenom, voix, pct_voix_exp
FROM (
    FROM clean_votes_2012
    UNION ALL BY NAME FROM clean_votes_2017
    UNION ALL BY NAME FROM clean_votes_2022
)
