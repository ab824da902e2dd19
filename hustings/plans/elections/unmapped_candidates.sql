-- The names that no party lists, per election.
-- uses: candidate_lines, candidate_bloc_lookup
SELECT annee, nom, count(*) AS n_blocks, sum(coalesce(voix, 0))::BIGINT AS voix
FROM candidate_lines JOIN candidate_bloc_lookup USING (nom)
WHERE parti = 'DIVERS'
GROUP BY ALL
