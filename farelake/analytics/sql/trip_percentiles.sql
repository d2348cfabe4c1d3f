SELECT
    pickup_month,
    measure,
    count(*) AS trip_count,
    quantile_cont(size, 0.5::DOUBLE) AS p50,
    quantile_cont(size, 0.9::DOUBLE) AS p90,
    quantile_cont(size, 0.99::DOUBLE) AS p99
FROM trips UNPIVOT (
    size FOR measure IN (trip_distance, total_amount, trip_duration_min, avg_speed_mph)
)
GROUP BY ALL
