WITH broken AS (
    SELECT
        *,
        tpep_pickup_datetime > INTERVAL 600 SECOND + lag(tpep_pickup_datetime) OVER (
            PARTITION BY pickup_lat_grid, pickup_lon_grid ORDER BY tpep_pickup_datetime
        ) AS starts_spell
    FROM trips
), numbered AS (
    SELECT
        *,
        count(*) FILTER (starts_spell) OVER (
            PARTITION BY pickup_lat_grid, pickup_lon_grid ORDER BY tpep_pickup_datetime
        ) AS spell
    FROM broken
)
SELECT
    pickup_lat_grid,
    pickup_lon_grid,
    min(tpep_pickup_datetime) AS spell_start,
    max(tpep_pickup_datetime) AS spell_end,
    count(*) AS trip_count,
    sum(total_amount) AS total_revenue
FROM numbered
GROUP BY pickup_lat_grid, pickup_lon_grid, spell
HAVING count(*) >= 3
