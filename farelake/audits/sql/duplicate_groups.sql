SELECT
    vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, total_amount,
    count(*) AS copy_count,
    count(DISTINCT source_file) AS file_count,
    min(ingestion_timestamp) AS first_ingested,
    max(ingestion_timestamp) AS last_ingested,
    count(DISTINCT (
        passenger_count, pickup_longitude, pickup_latitude, ratecode_id, dropoff_longitude,
        dropoff_latitude, payment_type, fare_amount, surcharge_amount, tip_amount, tolls_amount
    )) > 1 AS has_conflict
FROM valid_rows
GROUP BY ALL
HAVING copy_count > 1
