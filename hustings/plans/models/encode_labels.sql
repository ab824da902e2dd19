-- Each prepared row's class index and fixed bloc code.
-- uses: prepare_features
WITH classes AS (
    SELECT bloc_vainqueur AS decoded,
        (row_number() OVER (ORDER BY bloc_vainqueur) - 1)::INT AS class_index
    FROM prepare_features
    WHERE annee = 2017
    GROUP BY bloc_vainqueur
)
SELECT row_id, annee, bloc_vainqueur, class_index, decoded,
    list_position(['GAUCHE', 'CENTRE', 'DROITE', 'DIVERS'], bloc_vainqueur) - 1 AS bloc_code
FROM prepare_features LEFT JOIN classes ON decoded = bloc_vainqueur
