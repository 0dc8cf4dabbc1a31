-- Lines with their cells; the cells are null unless there are 22 and all quotes are closed.
SELECT
    *,
    regexp_replace(line_text, '\r$', '') AS content,
    regexp_matches(content, '^(QUARTER|"QUARTER")(,|$)') AS is_header,
    CASE WHEN regexp_full_match(content || ',', '(("([^"]|"")*"|[^",]*),){22}') THEN [
        nullif(CASE WHEN cell[1] = '"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
        FOR cell IN regexp_extract_all(content || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS cells
FROM $source
