SELECT
    source_file,
    received.vendorid,
    received.tpep_pickup_datetime,
    received.tpep_dropoff_datetime,
    received.trip_distance,
    received.total_amount,
    failed_rules
FROM rejected_rows
