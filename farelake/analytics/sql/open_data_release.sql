WITH placed AS (
    SELECT
        *,
        [pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude]::DECIMAL(18, 12)[]
            AS ends
    FROM stored_trips
), level_1 AS (
    SELECT
        trip_id,
        1 AS detail_level,
        date_trunc('hour', tpep_pickup_datetime)::TIMESTAMP AS period_start,
        [round(degrees, 2)::DOUBLE FOR degrees IN ends] AS cells,
        count(*) OVER (PARTITION BY period_start, cells) AS group_size
    FROM placed
    QUALIFY group_size >= 5
), level_2 AS (
    SELECT
        trip_id,
        2 AS detail_level,
        date_trunc('day', tpep_pickup_datetime)::TIMESTAMP AS period_start,
        [round(degrees, 2)::DOUBLE FOR degrees IN ends] AS cells,
        count(*) OVER (PARTITION BY period_start, cells) AS group_size
    FROM placed
    ANTI JOIN level_1 USING (trip_id)
    QUALIFY group_size >= 5
), level_3 AS (
    SELECT
        trip_id,
        3 AS detail_level,
        date_trunc('day', tpep_pickup_datetime)::TIMESTAMP AS period_start,
        [round(degrees, 1)::DOUBLE FOR degrees IN ends] AS cells,
        count(*) OVER (PARTITION BY period_start, cells) AS group_size
    FROM placed
    ANTI JOIN level_1 USING (trip_id)
    ANTI JOIN level_2 USING (trip_id)
    QUALIFY group_size >= 5
), level_4 AS (
    SELECT
        trip_id,
        4 AS detail_level,
        date_trunc('month', tpep_pickup_datetime)::TIMESTAMP AS period_start,
        [round(degrees, 1)::DOUBLE FOR degrees IN ends] AS cells,
        count(*) OVER (PARTITION BY period_start, cells) AS group_size
    FROM placed
    ANTI JOIN level_1 USING (trip_id)
    ANTI JOIN level_2 USING (trip_id)
    ANTI JOIN level_3 USING (trip_id)
    QUALIFY group_size >= 5
), released AS (
    FROM level_1 UNION ALL FROM level_2 UNION ALL FROM level_3 UNION ALL FROM level_4
)
SELECT
    coalesce(detail_level, 5) AS detail_level,
    period_start,
    cells[1] AS pickup_lat_grid,
    cells[2] AS pickup_lon_grid,
    cells[3] AS dropoff_lat_grid,
    cells[4] AS dropoff_lon_grid,
    group_size,
    passenger_count,
    payment_type,
    total_amount
FROM stored_trips LEFT JOIN released USING (trip_id)
