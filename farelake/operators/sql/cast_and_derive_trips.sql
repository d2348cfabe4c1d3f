SELECT
    vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
    pickup_longitude, pickup_latitude, ratecode_id, dropoff_longitude, dropoff_latitude,
    payment_type, fare_amount, surcharge_amount, tip_amount, tolls_amount, total_amount,
    source_file,
    seconds / 60 AS trip_duration_min,
    hour(tpep_pickup_datetime)::INTEGER AS pickup_hour,
    (dayofweek(tpep_pickup_datetime) + 1)::INTEGER AS pickup_dayofweek,
    tpep_pickup_datetime::DATE AS pickup_date,
    CASE WHEN seconds > 0 THEN trip_distance / (trip_duration_min / 60) END AS avg_speed_mph,
    pickup_month
FROM judged_rows
