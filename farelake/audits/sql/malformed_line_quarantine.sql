SELECT
    source_file,
    line_no,
    line_text,
    len(fields)::INTEGER AS field_count,
    len(string_split(header, ','))::INTEGER AS expected_count,
    CASE
        WHEN line_text = header THEN 'repeated_header'
        WHEN field_count < expected_count THEN 'too_few_fields'
        WHEN field_count > expected_count THEN 'too_many_fields'
    END AS reason
FROM loaded_lines
WHERE reason IS NOT NULL
