-- Votes per election, commune and candidate, with the commune's turnout.
-- uses: result_rows, candidate_lines
WITH counted AS (
    SELECT *, row_number() OVER (PARTITION BY annee, code_geo ORDER BY row_id) AS nth
    FROM result_rows
    WHERE code_geo IS NOT NULL
    QUALIFY nth = 1 OR annee = 2022
), turnout AS (
    SELECT annee, code_geo, max(libelle_commune) FILTER (nth = 1) AS libelle_commune,
        sum(coalesce(COLUMNS('inscrits|abstentions|votants|exprimes'), 0))::BIGINT
    FROM counted
    GROUP BY ALL
), by_name AS (
    SELECT annee, code_geo, nom, sum(coalesce(voix, 0))::BIGINT AS voix
    FROM candidate_lines SEMI JOIN counted USING (annee, row_id)
    GROUP BY ALL
)
SELECT annee, code_geo, libelle_commune, nom, voix, inscrits, abstentions, votants, exprimes
FROM by_name JOIN turnout USING (annee, code_geo)
