WITH exact AS (
    SELECT
        *,
        fare_amount::DECIMAL(28, 8) AS fare,
        surcharge_amount::DECIMAL(28, 8) + tolls_amount::DECIMAL(28, 8) AS extras,
        tip_amount::DECIMAL(28, 8) AS tip,
        total_amount::DECIMAL(28, 8) AS total,
        least(abs(pickup_latitude), abs(pickup_longitude)) AS pickup_north,
        -greatest(abs(pickup_latitude), abs(pickup_longitude)) AS pickup_east,
        least(abs(dropoff_latitude), abs(dropoff_longitude)) AS dropoff_north,
        -greatest(abs(dropoff_latitude), abs(dropoff_longitude)) AS dropoff_east,
        greatest(-1, least(floor(seconds / 86400), 2))::INTEGER AS days_late
    FROM rejected_rows
), mended AS (
    SELECT
        * REPLACE (
            pickup_north AS pickup_latitude,
            pickup_east AS pickup_longitude,
            dropoff_north AS dropoff_latitude,
            dropoff_east AS dropoff_longitude,
            tpep_dropoff_datetime - to_days(days_late) AS tpep_dropoff_datetime,
            seconds - 86400 * days_late AS seconds,
            coalesce(fare_amount, (total - tip - extras)::DOUBLE) AS fare_amount,
            coalesce(tip_amount, (total - fare - extras)::DOUBLE) AS tip_amount,
            coalesce(total_amount, (fare + tip + extras)::DOUBLE) AS total_amount
        ),
        concat_ws(
            ',',
            CASE WHEN pickup_latitude <> pickup_north THEN 'pickup_latitude' END,
            CASE WHEN pickup_longitude <> pickup_east THEN 'pickup_longitude' END,
            CASE WHEN dropoff_latitude <> dropoff_north THEN 'dropoff_latitude' END,
            CASE WHEN dropoff_longitude <> dropoff_east THEN 'dropoff_longitude' END,
            CASE WHEN days_late <> 0 THEN 'tpep_dropoff_datetime' END,
            CASE WHEN fare_amount IS NULL THEN 'fare_amount' END,
            CASE WHEN tip_amount IS NULL THEN 'tip_amount' END,
            CASE WHEN total_amount IS NULL THEN 'total_amount' END
        ) AS repaired_columns
    FROM exact
)
SELECT
    source_file,
    vendor_id,
    tpep_pickup_datetime,
    tpep_dropoff_datetime,
    trip_distance,
    total_amount,
    passenger_count,
    pickup_longitude,
    pickup_latitude,
    ratecode_id,
    dropoff_longitude,
    dropoff_latitude,
    payment_type,
    fare_amount,
    surcharge_amount,
    tip_amount,
    tolls_amount,
    repaired_columns
FROM mended
WHERE pickup_latitude BETWEEN 40.40 AND 41.10 AND pickup_longitude BETWEEN -74.40 AND -73.50
    AND dropoff_latitude BETWEEN 40.40 AND 41.10 AND dropoff_longitude BETWEEN -74.40 AND -73.50
    AND trip_distance > 0 AND seconds BETWEEN 1 AND 14400 AND passenger_count BETWEEN 1 AND 6
    AND fare_amount >= 0 AND tip_amount >= 0 AND total_amount >= 0
