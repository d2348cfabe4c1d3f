SELECT
    row_number() OVER (
        ORDER BY trip_count DESC, pickup_month, pickup_lat_grid, pickup_lon_grid
    )::INTEGER AS rank,
    pickup_month,
    pickup_lat_grid,
    pickup_lon_grid,
    trip_count,
    trip_count / sum(trip_count) OVER (PARTITION BY pickup_month) AS month_share
FROM demand_by_region
QUALIFY rank <= 20
