SELECT
    file_name,
    line_no,
    CASE
        WHEN content = '' THEN 'blank'
        WHEN is_header THEN 'stray_header'
        WHEN cells IS NULL THEN 'cell_count'
        ELSE 'bad_number'
    END AS reason,
    CASE WHEN reason = 'bad_number' THEN misfit END AS bad_column,
    line_text
FROM judged_lines
WHERE (cells IS NULL OR misfit IS NOT NULL) AND NOT (is_header AND line_no = 1)
