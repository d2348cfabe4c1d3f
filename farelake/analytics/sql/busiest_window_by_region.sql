WITH windows AS (
    SELECT
        pickup_month,
        pickup_lat_grid,
        pickup_lon_grid,
        pickup_second AS window_start,
        count(*) OVER (
            PARTITION BY pickup_lat_grid, pickup_lon_grid
            ORDER BY pickup_second
            RANGE BETWEEN CURRENT ROW AND INTERVAL 3599 SECOND FOLLOWING
        ) AS window_trips
    FROM trips
)
SELECT DISTINCT ON (pickup_month, pickup_lat_grid, pickup_lon_grid) *
FROM windows
ORDER BY window_trips DESC, window_start
