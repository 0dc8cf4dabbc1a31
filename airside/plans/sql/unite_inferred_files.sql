WITH cell_values AS (
    SELECT file_name, line_no, is_header, position::INT AS cell_position, cells[position] AS cell
    FROM split_lines, range(1, 23) positions(position)
    WHERE cells IS NOT NULL
), by_file AS (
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
), united AS (
    SELECT position::INT AS cell_position, coalesce(max(width), 4) AS width
    FROM range(1, 23) positions(position) LEFT JOIN by_file ON cell_position = position
    GROUP BY position
), header AS (
    SELECT cell_position, cell AS header_name
    FROM cell_values
    WHERE is_header AND line_no = 1 AND file_name = (SELECT min(file_name) FROM flight_lines)
)
SELECT
    cell_position,
    header_name,
    ['int', 'bigint', 'double', 'string'][width] AS column_type,
    count(line_no) AS row_count,
    count(cell) AS value_count,
    min(try_cast(cell AS DOUBLE)) FILTER (width < 4) AS min_value,
    max(try_cast(cell AS DOUBLE)) FILTER (width < 4) AS max_value,
    avg(try_cast(cell AS DOUBLE)) FILTER (width < 4) AS mean_value
FROM united
LEFT JOIN header USING (cell_position)
LEFT JOIN (FROM cell_values WHERE NOT is_header) USING (cell_position)
GROUP BY cell_position, header_name, width
