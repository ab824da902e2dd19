-- Commune totals after the recounts, computed from scratch, with the winners before and after.
-- uses: first_counts, current_stations
WITH lines AS (
    SELECT false AS recounted, code_geo, unnest(noms) AS nom, unnest(votes) AS voix
    FROM first_counts
    UNION ALL
    SELECT true, code_geo, unnest(noms), unnest(votes) FROM current_stations
), folded AS (
    SELECT nom,
        regexp_replace(
            upper(regexp_replace(strip_accents(nom), '[^\x00-\x7F]', '', 'g')),
            '^[\s\v]+|[\s\v]+$', '', 'g'
        ) AS nom_norm
    FROM (SELECT nom FROM lines UNION SELECT nom FROM candidate_parties)
), directory AS (
    SELECT nom_norm, arg_max(parti, row_id) AS parti
    FROM candidate_parties JOIN folded USING (nom)
    GROUP BY nom_norm
), blocs AS (
    SELECT nom, coalesce(bloc, 'DIVERS') AS bloc
    FROM folded LEFT JOIN directory d USING (nom_norm)
    LEFT JOIN party_blocs p ON p.parti = coalesce(d.parti, 'DIVERS')
), sums AS (
    SELECT recounted, code_geo,
        coalesce(sum(voix) FILTER (bloc = 'CENTRE'), 0)::BIGINT AS voix_centre,
        coalesce(sum(voix) FILTER (bloc = 'DIVERS'), 0)::BIGINT AS voix_divers,
        coalesce(sum(voix) FILTER (bloc = 'DROITE'), 0)::BIGINT AS voix_droite,
        coalesce(sum(voix) FILTER (bloc = 'GAUCHE'), 0)::BIGINT AS voix_gauche,
        CASE greatest(voix_centre, voix_divers, voix_droite, voix_gauche)
            WHEN voix_centre THEN 'CENTRE' WHEN voix_divers THEN 'DIVERS'
            WHEN voix_droite THEN 'DROITE' ELSE 'GAUCHE'
        END AS winner
    FROM lines LEFT JOIN blocs USING (nom)
    GROUP BY recounted, code_geo
), stations AS (
    SELECT code_geo, count(*) AS n_stations, count(*) FILTER (origin <> 'base') AS n_touched
    FROM current_stations
    GROUP BY code_geo
)
SELECT code_geo, n_stations, n_touched,
    a.voix_centre, a.voix_divers, a.voix_droite, a.voix_gauche,
    b.winner AS winner_before, a.winner AS winner_after
FROM stations
JOIN (FROM sums WHERE recounted) a USING (code_geo)
LEFT JOIN (FROM sums WHERE NOT recounted) b USING (code_geo)
