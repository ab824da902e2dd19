-- The curated long table of 2012.
-- uses: result_rows
SELECT *
FROM (
    SELECT r.departement AS code_departement, v.libelle_departement,
        r.commune AS code_commune, v.libelle_commune,
        v.inscrits, v.abstentions, pct_abs_ins AS pct_abstention,
        v.votants, pct_vot_ins AS pct_votants, blancs_et_nuls AS blancs_nuls,
        pct_blnuls_ins AS pct_blancs_nuls_ins, pct_blnuls_vot AS pct_blancs_nuls_vot,
        v.exprimes, pct_exp_ins AS pct_exprimes_ins, pct_exp_vot AS pct_exprimes_vot,
        unnest(list_value(*COLUMNS('^sexe_([1-9]|10)$'))) AS sexe,
        unnest(r.noms) AS nom,
        unnest(list_value(*COLUMNS('^prenom_'))) AS prenom,
        unnest(r.votes) AS voix,
        unnest(list_value(*COLUMNS('^pct_voix_ins_'))) AS pct_voix_ins,
        unnest(list_value(*COLUMNS('^pct_voix_exp_'))) AS pct_voix_exp,
        r.annee, 1 AS tour
    FROM votes_2012 v JOIN result_rows r ON r.annee = 2012 AND r.row_id = v.row_id
)
WHERE nom IS NOT NULL
