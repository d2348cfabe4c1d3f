-- Typed rows with the outcome of each quality rule.
SELECT
    *,
    strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
    date_diff(
        'second',
        date_trunc('second', tpep_pickup_datetime),
        date_trunc('second', tpep_dropoff_datetime)
    ) AS seconds,
    struct_pack(vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, total_amount)
        AS trip_key,
    seconds IS NULL OR trip_distance IS NULL OR total_amount IS NULL
        OR pickup_latitude IS NULL OR pickup_longitude IS NULL
        OR dropoff_latitude IS NULL OR dropoff_longitude IS NULL AS fails_missing_value,
    (
        pickup_latitude BETWEEN 40.40 AND 41.10 AND pickup_longitude BETWEEN -74.40 AND -73.50
        AND dropoff_latitude BETWEEN 40.40 AND 41.10 AND dropoff_longitude BETWEEN -74.40 AND -73.50
    ) IS NOT TRUE AS fails_outside_area,
    (trip_distance > 0) IS NOT TRUE AS fails_distance,
    (seconds BETWEEN 1 AND 14400) IS NOT TRUE AS fails_duration,
    (passenger_count BETWEEN 1 AND 6) IS NOT TRUE AS fails_passengers,
    (fare_amount >= 0 AND tip_amount >= 0 AND total_amount >= 0) IS NOT TRUE AS fails_amounts,
    NOT (
        fails_missing_value OR fails_outside_area OR fails_distance
        OR fails_duration OR fails_passengers OR fails_amounts
    ) AS is_valid
FROM typed_rows
