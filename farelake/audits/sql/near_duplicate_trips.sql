WITH signed AS (
    SELECT trip_id, tpep_pickup_datetime AS pickup, struct_pack(
        vendor_id, pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude,
        trip_distance, total_amount
    ) AS signature
    FROM stored_trips
), broken AS (
    SELECT
        *,
        pickup > lag(pickup) OVER (PARTITION BY signature ORDER BY pickup) + INTERVAL 60 SECOND
            AS starts_cluster
    FROM signed
), numbered AS (
    SELECT *, count(*) FILTER (starts_cluster) OVER (PARTITION BY signature ORDER BY pickup) AS chain
    FROM broken
)
SELECT
    trip_id,
    first_value(trip_id) OVER (PARTITION BY signature, chain ORDER BY pickup, trip_id)
        AS first_trip_id,
    count(*) OVER (PARTITION BY signature, chain) AS cluster_size
FROM numbered
QUALIFY cluster_size > 1
