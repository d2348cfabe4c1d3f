SELECT
    pickup_date,
    trip_count,
    median(trip_count) OVER (PARTITION BY date_trunc('month', pickup_date), dayofweek(pickup_date))
        AS usual_trips,
    trip_count / nullif(usual_trips, 0) AS demand_ratio,
    CASE
        WHEN demand_ratio < 0.5 THEN 'low'
        WHEN demand_ratio > 1.5 THEN 'high'
        WHEN demand_ratio IS NOT NULL THEN 'normal'
    END AS status
FROM calendar_days
