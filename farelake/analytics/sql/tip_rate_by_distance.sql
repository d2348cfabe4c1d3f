SELECT
    list_max([miles FOR miles IN [0, 1, 2, 5, 10, 20] IF miles <= trip_distance]) AS band_from_miles,
    pickup_hour,
    count(*) AS trip_count,
    avg((tip_amount > 0)::INTEGER) AS tipped_share,
    sum(tip_amount) / sum(fare_amount) AS tip_rate,
    avg(tip_amount) AS avg_tip
FROM trips
WHERE payment_type = 1 AND fare_amount > 0
GROUP BY 1, 2
