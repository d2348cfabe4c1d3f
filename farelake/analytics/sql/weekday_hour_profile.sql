WITH week AS (
    SELECT (slot // 24 + 1)::INTEGER AS pickup_dayofweek, (slot % 24)::INTEGER AS pickup_hour
    FROM range(168) AS slots(slot)
), days AS (
    SELECT pickup_dayofweek, count(DISTINCT pickup_date) AS dates FROM trips GROUP BY ALL
)
SELECT
    pickup_dayofweek,
    pickup_hour,
    count(trip_id) AS trip_count,
    coalesce(dates, 0) AS day_count,
    count(trip_id) / dates AS avg_trips_per_day,
    avg(total_amount) AS avg_total_amount
FROM week
LEFT JOIN days USING (pickup_dayofweek)
LEFT JOIN trips USING (pickup_dayofweek, pickup_hour)
GROUP BY pickup_dayofweek, pickup_hour, dates
