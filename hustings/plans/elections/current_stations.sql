-- The row that stands for each station after all recounts.
-- uses: first_counts, latest_recounts
SELECT code_geo, code_bureau, 'base' AS origin, row_id AS source_id,
    saisi_le, inscrits, votants, exprimes, noms, votes
FROM first_counts ANTI JOIN latest_recounts USING (code_geo, code_bureau)
UNION ALL
SELECT code_geo, code_bureau, if(f.row_id IS NULL, 'inserted', 'updated'), update_id,
    r.saisi_le, r.inscrits, r.votants, r.exprimes, r.noms, r.votes
FROM latest_recounts r LEFT JOIN first_counts f USING (code_geo, code_bureau)
