WITH levels AS (
    SELECT
        unnest([1, 2, 3]) AS grid_precision,
        pickup_month,
        unnest([round(exact_latitude, 1), round(exact_latitude, 2), round(exact_latitude, 3)]) AS lat,
        unnest([round(exact_longitude, 1), round(exact_longitude, 2), round(exact_longitude, 3)]) AS lon,
        total_millionths
    FROM trips
)
SELECT
    grid_precision,
    pickup_month,
    lat::DOUBLE AS pickup_lat_grid,
    lon::DOUBLE AS pickup_lon_grid,
    count(*) AS trip_count,
    (sum(total_millionths + 5000) // (10000 * count(*))) / 100 AS avg_total_amount
FROM levels
GROUP BY ALL
