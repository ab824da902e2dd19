-- The model inputs on the scale of the training year.
-- uses: prepare_features
WITH inputs AS (SELECT * EXCLUDE (code_geo, bloc_vainqueur) FROM prepare_features)
SELECT row_id, annee,
    (
        COLUMNS(* EXCLUDE (row_id, annee))
        - avg(COLUMNS(* EXCLUDE (row_id, annee))) FILTER (annee = 2017) OVER ()
    ) / CASE
        WHEN count(DISTINCT COLUMNS(* EXCLUDE (row_id, annee))) FILTER (annee = 2017) OVER () > 1
        THEN stddev_pop(COLUMNS(* EXCLUDE (row_id, annee))) FILTER (annee = 2017) OVER ()
        ELSE 1
    END
FROM inputs
