-- Each station's latest recount once all messages have arrived.
-- uses: latest_recounts
SELECT code_geo, code_bureau, update_id, saisi_le, inscrits, votants, exprimes, n_updates
FROM latest_recounts
