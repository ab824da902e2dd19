-- The correlation of each pair of features in training.
-- uses: prepare_features
WITH training AS (
    SELECT * EXCLUDE (annee, code_geo, bloc_vainqueur) FROM prepare_features WHERE annee = 2017
), cells AS (
    SELECT row_id, unnest(range(17)) AS place,
        unnest(list_value(UNPACK(alias(COLUMNS(* EXCLUDE (row_id)))))) AS feature,
        unnest(list_value(*COLUMNS(* EXCLUDE (row_id)))) AS x
    FROM training
)
SELECT a.feature AS feature_a, b.feature AS feature_b,
    CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.place > b.place
GROUP BY ALL
