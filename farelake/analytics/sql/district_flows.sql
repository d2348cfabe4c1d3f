SELECT
    pickup_month,
    origin.district AS pickup_district,
    destination.district AS dropoff_district,
    count(*) AS trip_count,
    avg(trip_duration_min) AS avg_trip_duration_min,
    sum(total_amount) AS total_revenue
FROM trips
LEFT JOIN trip_zones USING (trip_id)
LEFT JOIN city_zones AS origin ON origin.zone_id = pickup_zone_id
LEFT JOIN city_zones AS destination ON destination.zone_id = dropoff_zone_id
GROUP BY ALL
