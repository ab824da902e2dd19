-- The five leading candidates of every constituency.
-- uses: result_rows, candidate_lines, candidate_bloc_lookup
WITH by_name AS (
    SELECT departement, code_circonscription, nom_norm, sum(coalesce(voix, 0))::BIGINT AS voix
    FROM candidate_lines JOIN candidate_bloc_lookup USING (nom)
    GROUP BY ALL
), valid_votes AS (
    SELECT departement, code_circonscription, sum(exprimes) AS exprimes
    FROM result_rows
    GROUP BY ALL
)
SELECT departement AS code_departement, code_circonscription,
    row_number() OVER (PARTITION BY departement, code_circonscription ORDER BY voix DESC, nom_norm)
        ::INT AS rang,
    nom_norm, voix, voix / nullif(exprimes, 0) * 100 AS pct_voix_exp
FROM by_name JOIN valid_votes USING (departement, code_circonscription)
QUALIFY rang <= 5
