-- The labelled communes of the training and the test year, with null for NaN.
SELECT row_id, code_geo, libelle_commune, annee, inscrits, abstentions, votants, exprimes,
    if(isnan(COLUMNS('pct_|taux_|population_')), NULL, COLUMNS('pct_|taux_|population_')),
    bloc_vainqueur
FROM labelled_communes
WHERE annee IN (2017, 2022)
