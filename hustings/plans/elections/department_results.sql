-- Turnout, bloc shares and the winner per election and department.
-- uses: commune_bloc_shares, commune_candidate_votes
WITH turnout AS (
    SELECT DISTINCT annee, code_geo, inscrits, abstentions FROM commune_candidate_votes
), sums AS (
    SELECT annee, left(code_geo, -3) AS departement, count(*) AS n_communes,
        sum(COLUMNS('inscrits|abstentions|exprimes|voix_.*'))::BIGINT,
        list(bloc_vainqueur) AS winners
    FROM commune_bloc_shares JOIN turnout USING (annee, code_geo)
    GROUP BY ALL
), decided AS (
    SELECT *,
        CASE greatest(voix_centre, voix_divers, voix_droite, voix_gauche)
            WHEN voix_centre THEN 'CENTRE' WHEN voix_divers THEN 'DIVERS'
            WHEN voix_droite THEN 'DROITE' ELSE 'GAUCHE'
        END AS bloc_vainqueur
    FROM sums
)
SELECT annee, departement, n_communes, inscrits, abstentions, exprimes,
    abstentions / nullif(inscrits, 0) * 100 AS pct_abstention,
    coalesce(COLUMNS('voix_(.*)') / nullif(exprimes, 0) * 100, 0) AS "pct_\1",
    bloc_vainqueur, len([w FOR w IN winners IF w = bloc_vainqueur]) AS n_communes_won
FROM decided
