-- The non-blank lines of loaded files with their unquoted fields.
SELECT
    *,
    [
        CASE
            WHEN field LIKE '"%' THEN replace(regexp_replace(field, '^"|"$', '', 'g'), '\"', '"')
            ELSE field
        END
        FOR field IN regexp_extract_all(',' || line_text, ',((?:"(?:[^"\\]|\\.?)*"?)*[^,]*)', 1)
    ] AS fields
FROM trip_file_lines JOIN loaded_files USING (file_id)
WHERE trim(line_text, ' ') <> ''
