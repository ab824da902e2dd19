-- Stations and turnout per department and quarter of an hour.
-- uses: result_rows
SELECT departement, to_timestamp(floor(epoch(saisi_le) / 900) * 900) AS window_start,
    count(*) AS n_rows, sum(coalesce(inscrits, 0))::BIGINT AS inscrits,
    sum(coalesce(votants, 0))::BIGINT AS votants,
    sum(coalesce(votants, 0)) / nullif(sum(inscrits), 0) * 100 AS pct_votants
FROM result_rows
WHERE departement IS NOT NULL AND saisi_le IS NOT NULL
GROUP BY departement, window_start
