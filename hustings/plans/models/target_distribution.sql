-- The share of each label among the distinct communes of a year.
-- uses: distinct_communes
SELECT annee, bloc_vainqueur, count(*) AS n_communes,
    count(*) / sum(count(*)) OVER (PARTITION BY annee) AS share,
    printf('%.1f%%', round(share * 100, 1)) AS share_text
FROM distinct_communes
WHERE bloc_vainqueur IS NOT NULL
GROUP BY annee, bloc_vainqueur
