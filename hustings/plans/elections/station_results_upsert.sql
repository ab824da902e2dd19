-- The station table after the recounts are merged.
-- uses: current_stations
SELECT * EXCLUDE (noms, votes),
    coalesce(list_sum(list_where(votes, [n IS NOT NULL FOR n IN noms])), 0)::BIGINT AS total_voix
FROM current_stations
