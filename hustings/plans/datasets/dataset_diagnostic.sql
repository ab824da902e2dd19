-- Key figures of the training and test sets.
-- uses: build_model_dataset
SELECT annee, if(annee = 2017, 'train', 'test') AS role, count(*) AS n_communes,
    36 AS n_feature_columns,
    sum(38 - list_count(list_value(UNPACK(COLUMNS(*)::VARCHAR))))::BIGINT AS n_null_cells,
    count(*) FILTER (bloc_vainqueur = 'GAUCHE') AS n_gauche,
    count(*) FILTER (bloc_vainqueur = 'CENTRE') AS n_centre,
    count(*) FILTER (bloc_vainqueur = 'DROITE') AS n_droite,
    count(*) FILTER (bloc_vainqueur = 'DIVERS') AS n_divers,
    median(taux_chomage) AS median_chomage, avg(population_mun) AS mean_population
FROM build_model_dataset
GROUP BY annee
