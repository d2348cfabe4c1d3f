SELECT
    date_trunc('hour', tpep_pickup_datetime) AS window_start,
    count(*) FILTER (NOT is_late) AS trip_count,
    coalesce(sum(total_amount) FILTER (NOT is_late), 0) AS total_revenue,
    count(*) FILTER (is_late) AS late_count
FROM (
    SELECT *, ingestion_timestamp > tpep_pickup_datetime + INTERVAL 45 DAY AS is_late
    FROM stored_trips
)
GROUP BY ALL
