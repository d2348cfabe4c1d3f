SELECT
    pickup_month,
    pickup_lat_grid,
    pickup_lon_grid,
    count(*) AS trip_count,
    (sum(total_millionths + 5000) // (10000 * count(*))) / 100 AS avg_total_amount
FROM trips
GROUP BY ALL
