SELECT
    a.trip_id,
    count(*) AS partner_count,
    first(
        b.trip_id
        ORDER BY abs(epoch_us(a.tpep_pickup_datetime) - epoch_us(b.tpep_pickup_datetime)), b.trip_id
    ) AS best_partner_id
FROM stored_trips AS a
JOIN stored_trips AS b
    ON b.tpep_pickup_datetime >= a.tpep_pickup_datetime - INTERVAL 300 SECOND
    AND b.tpep_pickup_datetime <= a.tpep_pickup_datetime + INTERVAL 300 SECOND
WHERE a.trip_id <> b.trip_id
    AND a.passenger_count + b.passenger_count <= 6
    AND 2 * 6371000 * asin(sqrt(
        sin(radians(b.pickup_latitude - a.pickup_latitude) / 2) ** 2
        + cos(radians(a.pickup_latitude)) * cos(radians(b.pickup_latitude))
        * sin(radians(b.pickup_longitude - a.pickup_longitude) / 2) ** 2
    )) <= 300
    AND 2 * 6371000 * asin(sqrt(
        sin(radians(b.dropoff_latitude - a.dropoff_latitude) / 2) ** 2
        + cos(radians(a.dropoff_latitude)) * cos(radians(b.dropoff_latitude))
        * sin(radians(b.dropoff_longitude - a.dropoff_longitude) / 2) ** 2
    )) <= 300
GROUP BY a.trip_id
