WITH hours AS (
    SELECT
        pickup_lat_grid, pickup_lon_grid, pickup_hour,
        count(*) AS trip_count,
        median(avg_speed_mph) AS median_speed_mph
    FROM trips
    GROUP BY ALL
), cells AS (
    SELECT pickup_lat_grid, pickup_lon_grid, median(avg_speed_mph) AS cell_median_speed_mph
    FROM trips
    GROUP BY ALL
)
SELECT *, median_speed_mph / cell_median_speed_mph AS speed_ratio
FROM hours JOIN cells USING (pickup_lat_grid, pickup_lon_grid)
