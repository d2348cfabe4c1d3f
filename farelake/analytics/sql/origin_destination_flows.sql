SELECT
    pickup_month, pickup_lat_grid, pickup_lon_grid, dropoff_lat_grid, dropoff_lon_grid,
    count(*) AS trip_count,
    avg(trip_duration_min) AS avg_trip_duration_min,
    avg(total_amount) AS avg_total_amount,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_month, pickup_lat_grid, pickup_lon_grid)
        AS origin_share
FROM trips
GROUP BY pickup_month, pickup_lat_grid, pickup_lon_grid, dropoff_lat_grid, dropoff_lon_grid
