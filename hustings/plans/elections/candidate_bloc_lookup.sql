-- Every spelling of a candidate's name, with its party and bloc.
-- uses: candidate_lines
WITH folded AS (
    SELECT nom,
        regexp_replace(
            upper(regexp_replace(strip_accents(nom), '[^\x00-\x7F]', '', 'g')),
            '^[\s\v]+|[\s\v]+$', '', 'g'
        ) AS nom_norm
    FROM (SELECT nom FROM candidate_lines UNION SELECT nom FROM candidate_parties)
), directory AS (
    SELECT nom_norm, arg_max(parti, row_id) AS parti
    FROM candidate_parties JOIN folded USING (nom)
    GROUP BY nom_norm
), affiliated AS (
    SELECT nom, nom_norm, coalesce(parti, 'DIVERS') AS parti
    FROM folded LEFT JOIN directory USING (nom_norm)
    WHERE nom IN (SELECT nom FROM candidate_lines)
)
SELECT nom, nom_norm, parti, coalesce(bloc, 'DIVERS') AS bloc
FROM affiliated LEFT JOIN party_blocs USING (parti)
