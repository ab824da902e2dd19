-- Votes and shares by bloc, and the winner, per election and commune.
-- uses: commune_candidate_votes, candidate_bloc_lookup
WITH sums AS (
    SELECT annee, code_geo, exprimes,
        sum(if(bloc = 'CENTRE', voix, 0))::BIGINT AS voix_centre,
        sum(if(bloc = 'DIVERS', voix, 0))::BIGINT AS voix_divers,
        sum(if(bloc = 'DROITE', voix, 0))::BIGINT AS voix_droite,
        sum(if(bloc = 'GAUCHE', voix, 0))::BIGINT AS voix_gauche
    FROM commune_candidate_votes JOIN candidate_bloc_lookup USING (nom)
    GROUP BY ALL
), shares AS (
    SELECT *,
        coalesce(round_even(COLUMNS('voix_(.*)') / nullif(exprimes, 0) * 100 * 100, 0) / 100, 0)
            AS "pct_\1"
    FROM sums
)
SELECT *,
    CASE greatest(pct_centre, pct_divers, pct_droite, pct_gauche)
        WHEN pct_centre THEN 'CENTRE' WHEN pct_divers THEN 'DIVERS'
        WHEN pct_droite THEN 'DROITE' ELSE 'GAUCHE'
    END AS bloc_vainqueur
FROM shares
