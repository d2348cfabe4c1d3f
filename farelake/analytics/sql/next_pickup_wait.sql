WITH waits AS (
    SELECT
        ended.dropoff_lat_grid,
        ended.dropoff_lon_grid,
        hour(ended.dropoff_second)::INTEGER AS dropoff_hour,
        date_diff('second', ended.dropoff_second, begun.pickup_second) AS wait
    FROM trips AS ended
    ASOF LEFT JOIN trips AS begun
        ON begun.pickup_lat_grid = ended.dropoff_lat_grid
        AND begun.pickup_lon_grid = ended.dropoff_lon_grid
        AND ended.dropoff_second <= begun.pickup_second
)
SELECT
    dropoff_lat_grid,
    dropoff_lon_grid,
    dropoff_hour,
    count(*) AS dropoff_count,
    count(*) FILTER (wait <= 3600) AS matched_count,
    avg(wait) FILTER (wait <= 3600) AS avg_wait_seconds
FROM waits
GROUP BY ALL
