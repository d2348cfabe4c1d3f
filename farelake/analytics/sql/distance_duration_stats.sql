SELECT
    pickup_month,
    (sum(distance_millionths + 5000) // (10000 * count(*))) / 100 AS avg_trip_distance_miles,
    (sum(seconds * 100 + 30) // (60 * count(*))) / 100 AS avg_trip_duration_min,
    round(favg(avg_speed_mph)::DECIMAL(28, 10), 2)::DOUBLE AS avg_speed_mph
FROM trips
GROUP BY ALL
