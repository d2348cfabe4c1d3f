-- Stored trips with their trip key as one value, in which nulls match.
SELECT
    *,
    struct_pack(vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, total_amount)
        AS trip_key
FROM trips
