SELECT
    pickup_month,
    zone_id,
    zone_name,
    district,
    count(*) AS trip_count,
    avg(total_amount) AS avg_total_amount
FROM trips
LEFT JOIN trip_zones USING (trip_id)
LEFT JOIN city_zones ON zone_id = pickup_zone_id
GROUP BY ALL
