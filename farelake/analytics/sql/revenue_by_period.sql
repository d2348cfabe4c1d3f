SELECT
    pickup_month,
    count(*) AS trip_count,
    ((sum(total_millionths) + 5000) // 10000) / 100 AS total_revenue,
    ((sum(fare_millionths) + 5000) // 10000) / 100 AS total_fare,
    ((sum(tip_millionths) + 5000) // 10000) / 100 AS total_tips,
    round(sum(tolls_amount::DECIMAL(28, 6)), 2)::DOUBLE AS total_tolls,
    (sum(tip_millionths + 5000) // (10000 * count(*))) / 100 AS avg_tip
FROM trips
GROUP BY ALL
