WITH delivered AS (
    SELECT pickup_month, trip_key, list(DISTINCT (
        passenger_count, pickup_longitude, pickup_latitude, ratecode_id, dropoff_longitude,
        dropoff_latitude, payment_type, fare_amount, surcharge_amount, tip_amount, tolls_amount
    )) AS versions
    FROM valid_rows
    GROUP BY ALL
), stored AS (
    SELECT pickup_month, trip_key, trip_id, (
        passenger_count, pickup_longitude, pickup_latitude, ratecode_id, dropoff_longitude,
        dropoff_latitude, payment_type, fare_amount, surcharge_amount, tip_amount, tolls_amount
    ) AS numbers
    FROM keyed_trips
)
SELECT
    pickup_month,
    count(*) FILTER (trip_id IS NULL) AS only_raw,
    count(*) FILTER (versions IS NULL) AS only_stored,
    count(*) - only_raw - only_stored AS in_both,
    count(*) FILTER (trip_id IS NOT NULL AND NOT list_contains(versions, numbers)) AS conflicting
FROM delivered FULL JOIN stored USING (pickup_month, trip_key)
GROUP BY pickup_month
