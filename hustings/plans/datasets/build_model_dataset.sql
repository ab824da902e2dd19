-- The training and test sets.
-- uses: elections_with_indicators
SELECT code_geo, code_commune, libelle_commune, annee,
    inscrits, abstentions, votants, exprimes, pct_abstention,
    coalesce(COLUMNS('nom_cand.'), 'ABSENT'),
    coalesce(COLUMNS('pct_cand.'), 0),
    coalesce(COLUMNS('bloc_cand.'), 'ABSENT'),
    pct_centre, pct_divers, pct_droite, pct_gauche, bloc_vainqueur,
    coalesce(
        COLUMNS('taux_|population_|nb_(chomeurs|actifs|faits)'),
        median(COLUMNS('taux_|population_|nb_(chomeurs|actifs|faits)')) OVER (PARTITION BY annee)
    ),
    nb_indicateurs,
    list_position(['GAUCHE', 'CENTRE', 'DROITE', 'DIVERS'], bloc_vainqueur) - 1
        AS bloc_vainqueur_encoded
FROM elections_with_indicators
