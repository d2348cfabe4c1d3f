SELECT
    file_name AS source_file,
    loaded.file_id IS NOT NULL AS is_loaded,
    loaded.ref_month,
    CASE WHEN loaded.file_id IS NOT NULL THEN
        (SELECT count(*) FROM loaded_lines AS line WHERE line.file_id = loaded.file_id)
    END AS row_count
FROM trip_files LEFT JOIN loaded_files AS loaded ON loaded.file_id = trip_files.file_id
