-- The lines of id files that are not blank.
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY line_no) AS position
FROM (
    SELECT run_id, line_no, regexp_replace(line_text, '^{space}+|{space}+$', '', 'g') AS property_id
    FROM id_file_lines
)
WHERE property_id <> ''
