-- Trips and revenue for every day of every month that has a pickup.
WITH days AS (
    SELECT unnest(generate_series(first_day, last_day(first_day), INTERVAL 1 DAY))::DATE AS pickup_date
    FROM (SELECT DISTINCT date_trunc('month', pickup_date) AS first_day FROM trips)
)
SELECT pickup_date, count(trip_id) AS trip_count, coalesce(sum(total_amount), 0) AS revenue
FROM days LEFT JOIN trips USING (pickup_date)
GROUP BY ALL
