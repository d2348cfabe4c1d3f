SELECT
    pickup_month,
    pickup_lat_grid,
    pickup_lon_grid,
    row_number() OVER (cell ORDER BY count(*) DESC, pickup_hour)::INTEGER AS rank,
    pickup_hour,
    count(*) AS trip_count,
    count(*) / sum(count(*)) OVER cell AS cell_share
FROM trips
GROUP BY pickup_month, pickup_lat_grid, pickup_lon_grid, pickup_hour
WINDOW cell AS (PARTITION BY pickup_month, pickup_lat_grid, pickup_lon_grid)
QUALIFY rank <= 5
