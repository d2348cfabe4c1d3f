WITH placed AS (
    SELECT
        source_file,
        is_valid,
        rank() OVER in_delivery_order = 1 AS in_first_load,
        row_number() OVER in_delivery_order = 1 AS is_first
    FROM judged_rows
    WINDOW in_delivery_order AS (
        PARTITION BY is_valid, trip_key ORDER BY ref_month, source_file, ingestion_timestamp
    )
)
SELECT
    source_file,
    count(*) AS rows_read,
    count(*) FILTER (NOT is_valid) AS rows_invalid,
    count(*) FILTER (is_valid AND NOT in_first_load) AS rows_resent,
    count(*) FILTER (is_valid AND in_first_load AND NOT is_first) AS rows_repeated,
    count(*) FILTER (is_valid AND is_first) AS rows_kept,
    rows_kept / rows_read AS kept_share
FROM placed
GROUP BY source_file
