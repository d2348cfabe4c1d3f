-- The files of the landing folder that get loaded.
SELECT
    file_id,
    header,
    file_name AS source_file,
    coalesce(nullif(regexp_extract(file_name, '\d{4}-\d{2}'), ''), 'unknown') AS ref_month
FROM trip_files
WHERE file_name LIKE '%.csv' AND file_name NOT LIKE '%/%'
