-- Every raw row with typed values, and the row as received.
WITH readable AS (
    SELECT
        raw_trips AS received,
        try_cast(regexp_extract(
            COLUMNS('id$|_count$|_distance$|itude$|_type$|_amount$'),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
        ) AS DOUBLE),
        make_timestamp(epoch_us(try_cast(regexp_replace(
            regexp_extract(COLUMNS('_datetime$'), '^ *(\d{4}-\d\d-\d\d.*?) *$', 1),
            '^.{11}[0-9:.]+$', '\0Z'
        ) AS TIMESTAMPTZ)))
    FROM raw_trips
), bounded AS (
    SELECT
        received,
        CASE WHEN isfinite(COLUMNS(* EXCLUDE received)) THEN COLUMNS(* EXCLUDE received) END
    FROM readable
)
SELECT
    try_cast(trunc(vendorid) AS INTEGER) AS vendor_id,
    tpep_pickup_datetime,
    tpep_dropoff_datetime,
    try_cast(trunc(passenger_count) AS INTEGER) AS passenger_count,
    trip_distance,
    pickup_longitude,
    pickup_latitude,
    try_cast(trunc(ratecodeid) AS INTEGER) AS ratecode_id,
    dropoff_longitude,
    dropoff_latitude,
    try_cast(trunc(payment_type) AS INTEGER) AS payment_type,
    fare_amount,
    surcharge_amount,
    tip_amount,
    tolls_amount,
    total_amount,
    received.trip_note,
    received.source_file,
    received.ingestion_timestamp,
    received.ref_month,
    received
FROM bounded
