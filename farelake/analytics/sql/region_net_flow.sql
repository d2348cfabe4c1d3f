WITH ends (lat_grid, lon_grid, hour_of_day, inflow) AS (
    SELECT pickup_lat_grid, pickup_lon_grid, pickup_hour, -1 FROM trips
    UNION ALL
    SELECT dropoff_lat_grid, dropoff_lon_grid, hour(dropoff_second)::INTEGER, 1 FROM trips
)
SELECT
    lat_grid,
    lon_grid,
    hour_of_day,
    count(*) FILTER (inflow = -1) AS pickups,
    count(*) FILTER (inflow = 1) AS dropoffs,
    sum(inflow)::BIGINT AS net_inflow,
    sum(sum(inflow)) OVER (PARTITION BY lat_grid, lon_grid ORDER BY hour_of_day)::BIGINT
        AS running_inflow
FROM ends
GROUP BY lat_grid, lon_grid, hour_of_day
