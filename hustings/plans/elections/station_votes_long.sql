-- One row per polling station row and candidate.
-- uses: result_rows
SELECT *
FROM (
    SELECT r.row_id, unnest(range(1, 13))::INT AS block_no, r.code_geo, r.code_bureau,
        unnest([v.numero_panneau, *COLUMNS('^unnamed_(28|35|42|49|56|63|70|77|84|91|98)$')])
            AS numero_panneau,
        unnest([v.sexe, *COLUMNS('^unnamed_(29|36|43|50|57|64|71|78|85|92|99)$')]) AS sexe,
        unnest(r.noms) AS nom,
        unnest([v.prenom, *COLUMNS('^unnamed_(31|38|45|52|59|66|73|80|87|94|101)$')]) AS prenom,
        unnest(r.votes) AS voix,
        unnest([v.pct_voix_ins, *COLUMNS('^unnamed_(33|40|47|54|61|68|75|82|89|96|103)$')])
            AS pct_voix_ins,
        unnest([v.pct_voix_exp, *COLUMNS('^unnamed_(34|41|48|55|62|69|76|83|90|97|104)$')])
            AS pct_voix_exp
    FROM votes_2022 v JOIN result_rows r ON r.annee = 2022 AND r.row_id = v.row_id
)
WHERE nom IS NOT NULL
