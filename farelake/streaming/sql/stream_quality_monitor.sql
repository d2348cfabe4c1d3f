SELECT
    source_file,
    count(*) AS row_count,
    count(*) FILTER (NOT is_valid) AS invalid_count,
    invalid_count / row_count AS invalid_ratio,
    invalid_count * 100 > row_count * 8 AS is_alert
FROM judged_rows
GROUP BY source_file
