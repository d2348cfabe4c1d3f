WITH binned AS (
    SELECT
        pickup_month,
        unnest(['pickup_hour', 'payment_type', 'passenger_count', 'trip_distance']) AS feature,
        unnest([pickup_hour, payment_type, passenger_count, least(floor(trip_distance), 20)]) AS bin
    FROM trips
), sides AS (
    SELECT
        months.pickup_month,
        feature,
        bin,
        count(*) FILTER (binned.pickup_month = months.pickup_month) AS own,
        count(*) FILTER (binned.pickup_month <> months.pickup_month) AS other
    FROM binned JOIN (SELECT DISTINCT pickup_month, feature FROM binned) AS months USING (feature)
    GROUP BY ALL
), shares AS (
    SELECT *, own / sum(own) OVER bins - other / nullif(sum(other) OVER bins, 0) AS difference
    FROM sides
    WINDOW bins AS (PARTITION BY pickup_month, feature)
)
SELECT pickup_month, feature, sum(own)::BIGINT AS trip_count, sum(abs(difference)) / 2 AS drift
FROM shares
GROUP BY ALL
