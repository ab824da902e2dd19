-- The curated long table of 2022: stations summed by constituency, commune and candidate.
-- uses: result_rows, station_votes_long
WITH lines AS (
    SELECT r.departement AS code_departement, v.libelle_departement,
        v.code_circonscription, v.libelle_circonscription,
        r.commune AS code_commune, v.libelle_commune, l.nom, l.prenom, l.sexe, l.numero_panneau,
        v.inscrits, v.abstentions, v.votants, v.blancs, v.nuls, v.exprimes, l.voix
    FROM station_votes_long l
    JOIN votes_2022 v ON v.row_id = l.row_id
    JOIN result_rows r ON r.annee = 2022 AND r.row_id = l.row_id
), sums AS (
    SELECT COLUMNS('^(code_|libelle_|nom|prenom|sexe|numero_panneau)'),
        sum(coalesce(COLUMNS('inscrits|abstentions|votants|blancs|nuls|exprimes|voix'), 0))::BIGINT
    FROM lines
    WHERE COLUMNS('^(code_|libelle_|nom|prenom|sexe|numero_panneau)') IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    round_even(abstentions / nullif(inscrits, 0) * 100 * 100, 0) / 100 AS pct_abstention,
    round_even(votants / nullif(inscrits, 0) * 100 * 100, 0) / 100 AS pct_votants,
    round_even(blancs / nullif(inscrits, 0) * 100 * 100, 0) / 100 AS pct_blancs_ins,
    round_even(blancs / nullif(votants, 0) * 100 * 100, 0) / 100 AS pct_blancs_vot,
    round_even(nuls / nullif(inscrits, 0) * 100 * 100, 0) / 100 AS pct_nuls_ins,
    round_even(nuls / nullif(votants, 0) * 100 * 100, 0) / 100 AS pct_nuls_vot,
    round_even(exprimes / nullif(inscrits, 0) * 100 * 100, 0) / 100 AS pct_exprimes_ins,
    round_even(exprimes / nullif(votants, 0) * 100 * 100, 0) / 100 AS pct_exprimes_vot,
    round_even(voix / nullif(inscrits, 0) * 100 * 100, 0) / 100 AS pct_voix_ins,
    round_even(voix / nullif(exprimes, 0) * 100 * 100, 0) / 100 AS pct_voix_exp,
    2022 AS annee, 1 AS tour
FROM sums
