SELECT
    window_start,
    pickup_lat_grid,
    pickup_lon_grid,
    count(*) AS trip_count,
    sum(total_amount) AS total_revenue
FROM (
    SELECT
        *,
        time_bucket(INTERVAL 15 MINUTE, pickup_second) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM trips
)
GROUP BY ALL
