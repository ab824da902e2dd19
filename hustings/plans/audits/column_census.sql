-- Every column of the station sheet with its type and counts.
WITH described AS (
    SELECT column_name, row_number() OVER ()::INT AS position,
        lower(split_part(column_type, ' ', 1)) AS type
    FROM (DESCRIBE votes_2022)
), counted AS (
    FROM (SELECT count(COLUMNS(*)) FROM votes_2022)
        UNPIVOT (n_filled FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, position, replace(type, 'varchar', 'string') AS data_type,
    type IN ('bigint', 'double') AS is_numeric, n_filled,
    (SELECT count(*) FROM votes_2022) - n_filled AS n_null
FROM described JOIN counted USING (column_name)
