WITH days AS (
    SELECT
        pickup_second,
        dropoff_second,
        unnest(range(pickup_date::TIMESTAMP, dropoff_second, INTERVAL 1 DAY)) AS midnight
    FROM trips
), parts AS (
    SELECT
        midnight::DATE AS service_date,
        greatest(pickup_second, midnight) AS begins,
        least(dropoff_second, midnight + INTERVAL 1 DAY) AS ends
    FROM days
), changes AS (
    SELECT service_date, begins AS instant, 1 AS change, date_diff('second', begins, ends) AS length
    FROM parts
    UNION ALL
    SELECT service_date, ends, -1, 0 FROM parts
), levels AS (
    SELECT *, sum(change) OVER (PARTITION BY service_date ORDER BY instant)::BIGINT AS under_way
    FROM changes
)
SELECT
    service_date,
    max(under_way) AS peak_trips,
    first(instant ORDER BY under_way DESC, instant) AS peak_time,
    sum(length)::BIGINT AS occupied_seconds
FROM levels
GROUP BY ALL
