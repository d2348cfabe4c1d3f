SELECT
    pickup_month,
    pickup_hour,
    trip_count,
    row_number() OVER (PARTITION BY pickup_month ORDER BY trip_count DESC, pickup_hour)::INTEGER
        AS rank
FROM trips_by_hour
QUALIFY rank <= 5
