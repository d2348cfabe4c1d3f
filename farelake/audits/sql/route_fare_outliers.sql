WITH compared AS (
    SELECT
        trip_id,
        fare_amount,
        count(*) OVER route AS route_trips,
        quantile_cont(fare_amount, 0.25) OVER route AS fare_q1,
        quantile_cont(fare_amount, 0.75) OVER route AS fare_q3
    FROM trips
    WINDOW route AS (PARTITION BY pickup_lat_grid, pickup_lon_grid, dropoff_lat_grid, dropoff_lon_grid)
)
SELECT
    *,
    CASE
        WHEN round(fare_amount - fare_q3 - 1.5 * (fare_q3 - fare_q1), 9) > 0 THEN 'high'
        WHEN round(fare_q1 - fare_amount - 1.5 * (fare_q3 - fare_q1), 9) > 0 THEN 'low'
    END AS direction
FROM compared
WHERE route_trips >= 5 AND direction IS NOT NULL
