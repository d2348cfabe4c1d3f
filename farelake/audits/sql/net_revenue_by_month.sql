WITH charges AS (
    SELECT DISTINCT
        charge.trip_key,
        charge.pickup_month,
        charge.total_amount,
        refund.total_amount IS NOT NULL AS is_refunded
    FROM valid_rows AS charge
    LEFT JOIN refund_matching AS refund
        ON refund.vendor_id IS NOT DISTINCT FROM charge.vendor_id
        AND refund.tpep_pickup_datetime = charge.tpep_pickup_datetime
        AND refund.tpep_dropoff_datetime = charge.tpep_dropoff_datetime
        AND refund.trip_distance = charge.trip_distance
        AND refund.total_amount = -charge.total_amount
)
SELECT
    pickup_month,
    count(*) AS trip_count,
    count(*) FILTER (is_refunded) AS refunded_trips,
    sum(total_amount) AS gross_revenue,
    coalesce(sum(total_amount) FILTER (is_refunded), 0) AS refunded_revenue,
    coalesce(sum(total_amount) FILTER (NOT is_refunded), 0) AS net_revenue
FROM charges
GROUP BY ALL
