SELECT
    count(*) AS rows_read,
    count(*) FILTER (is_valid) AS rows_valid,
    count(DISTINCT trip_key) FILTER (is_valid) AS rows_kept,
    rows_read - rows_kept AS rows_discarded,
    rows_discarded / nullif(rows_read, 0) AS discard_ratio,
    count(*) FILTER (fails_missing_value) AS fail_missing_value,
    count(*) FILTER (fails_outside_area) AS fail_outside_area,
    count(*) FILTER (fails_distance) AS fail_distance,
    count(*) FILTER (fails_duration) AS fail_duration,
    count(*) FILTER (fails_passengers) AS fail_passengers,
    count(*) FILTER (fails_amounts) AS fail_amounts
FROM judged_rows
