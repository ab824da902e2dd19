-- The rows of all three result sheets, with clean codes and their blocks as two lists.
WITH sheets AS (
    SELECT 2012 AS annee, row_id, code_departement, code_commune, libelle_commune,
        inscrits, abstentions, votants, exprimes, blancs_et_nuls AS invalid,
        list_value(*COLUMNS('^nom_([1-9]|10)$')) AS noms,
        list_value(*COLUMNS('^voix_([1-9]|10)$')) AS votes
    FROM votes_2012
    UNION ALL BY NAME
    SELECT 2017 AS annee, row_id, code_departement, code_commune, libelle_commune,
        inscrits, abstentions, votants, exprimes, blancs + nuls AS invalid,
        list_value(*COLUMNS('^nom_([1-9]|10|11)$')) AS noms,
        list_value(*COLUMNS('^voix_([1-9]|10|11)$')) AS votes
    FROM votes_2017
    UNION ALL BY NAME
    SELECT 2022 AS annee, row_id, code_departement, code_commune, libelle_commune,
        inscrits, abstentions, votants, exprimes, blancs + nuls AS invalid,
        saisi_le, code_circonscription, code_bureau,
        [nom, unnamed_30, unnamed_37, unnamed_44, unnamed_51, unnamed_58, unnamed_65,
            unnamed_72, unnamed_79, unnamed_86, unnamed_93, unnamed_100] AS noms,
        [voix, unnamed_32, unnamed_39, unnamed_46, unnamed_53, unnamed_60, unnamed_67,
            unnamed_74, unnamed_81, unnamed_88, unnamed_95, unnamed_102] AS votes
    FROM votes_2022
), trimmed AS (
    SELECT * EXCLUDE (code_departement, code_commune),
        regexp_replace(code_departement, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS d,
        regexp_replace(code_commune, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS c
    FROM sheets
)
SELECT * EXCLUDE (d, c),
    lpad(d, greatest(length(d), 2)::INT, '0') AS departement,
    lpad(c, greatest(length(c), 5)::INT, '0') AS commune,
    departement || right(commune, 3) AS code_geo,
    coalesce(list_sum(list_where(votes, [n IS NOT NULL FOR n IN noms])), 0)::BIGINT AS total_voix
FROM trimmed
