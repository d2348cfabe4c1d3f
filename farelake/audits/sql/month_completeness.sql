SELECT
    pickup_month,
    days_after_month,
    count(*) AS trip_count,
    sum(count(*)) OVER (PARTITION BY pickup_month ORDER BY days_after_month)
        / sum(count(*)) OVER (PARTITION BY pickup_month) AS loaded_share
FROM (
    SELECT
        pickup_month,
        greatest(ingestion_timestamp::DATE - last_day(pickup_date), 0)::INTEGER AS days_after_month
    FROM trips
)
GROUP BY pickup_month, days_after_month
