-- Stored trips with derived attributes, grid cells, and amounts in millionths for exact sums.
SELECT
    *,
    date_trunc('second', tpep_pickup_datetime) AS pickup_second,
    date_trunc('second', tpep_dropoff_datetime) AS dropoff_second,
    date_diff('second', pickup_second, dropoff_second) AS seconds,
    seconds / 60 AS trip_duration_min,
    trip_distance / (trip_duration_min / 60) AS avg_speed_mph,
    strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
    tpep_pickup_datetime::DATE AS pickup_date,
    hour(tpep_pickup_datetime)::INTEGER AS pickup_hour,
    (dayofweek(tpep_pickup_datetime) + 1)::INTEGER AS pickup_dayofweek,
    pickup_latitude::DECIMAL(18, 12) AS exact_latitude,
    pickup_longitude::DECIMAL(18, 12) AS exact_longitude,
    round(exact_latitude, 2)::DOUBLE AS pickup_lat_grid,
    round(exact_longitude, 2)::DOUBLE AS pickup_lon_grid,
    round(dropoff_latitude::DECIMAL(18, 12), 2)::DOUBLE AS dropoff_lat_grid,
    round(dropoff_longitude::DECIMAL(18, 12), 2)::DOUBLE AS dropoff_lon_grid,
    (total_amount * 1e6)::HUGEINT AS total_millionths,
    (fare_amount * 1e6)::HUGEINT AS fare_millionths,
    (tip_amount * 1e6)::HUGEINT AS tip_millionths,
    (trip_distance * 1e6)::HUGEINT AS distance_millionths
FROM stored_trips
