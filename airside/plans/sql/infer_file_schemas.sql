WITH cell_values AS (
    SELECT file_name, line_no, is_header, position::INT AS cell_position, cells[position] AS cell
    FROM split_lines, range(1, 23) positions(position)
    WHERE cells IS NOT NULL
), widths AS (
    SELECT file_name, cell_position, coalesce(max(CASE
        WHEN cell IS NULL THEN NULL
        WHEN regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS INT) IS NOT NULL THEN 1
        WHEN regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL THEN 2
        WHEN regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?') THEN 3
        ELSE 4
    END), 4) AS width
    FROM cell_values
    WHERE NOT is_header
    GROUP BY file_name, cell_position
)
SELECT
    file_name,
    cell_position,
    cell AS header_name,
    ['int', 'bigint', 'double', 'string'][width] AS inferred_type,
    ['int', 'bigint', 'double', 'string'][max(width) OVER (PARTITION BY cell_position)]
        AS united_type
FROM widths
LEFT JOIN (FROM cell_values WHERE is_header AND line_no = 1) USING (file_name, cell_position)
