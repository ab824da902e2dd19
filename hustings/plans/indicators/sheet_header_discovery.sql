-- Where each sheet's header is, its names, and the number of rows below it.
-- uses: sheet_headers
SELECT annee, departement, header_ligne, found,
    if(len(names) = 0, '', array_to_string(names, '|')) AS names,
    count(*) FILTER (ligne > header_ligne) AS n_rows_below
FROM sheet_headers JOIN population_sheets USING (annee, departement)
GROUP BY ALL
