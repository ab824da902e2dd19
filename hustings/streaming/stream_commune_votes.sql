-- Votes per commune and name once all stations have reported.
-- uses: candidate_lines
SELECT code_geo, nom, count(*) AS n_blocks, sum(coalesce(voix, 0))::BIGINT AS voix,
    sum(coalesce(exprimes, 0))::BIGINT AS exprimes,
    sum(coalesce(voix, 0)) / nullif(sum(exprimes), 0) * 100 AS pct_voix_exp
FROM candidate_lines
WHERE annee = 2022 AND code_geo IS NOT NULL
GROUP BY code_geo, nom
