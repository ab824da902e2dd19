-- The names of each labelled row's null columns, in table order.
-- uses: labelled_rows
SELECT row_id, annee,
    list_where(all_names, [cell IS NULL FOR cell IN cells]) AS names
FROM (
    SELECT row_id, annee, list_value(UNPACK(alias(COLUMNS(*)))) AS all_names,
        list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells
    FROM labelled_rows
)
