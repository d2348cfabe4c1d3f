SELECT
    grouping(pickup_month, vendor_id, payment_type)::INTEGER AS subtotal_level,
    pickup_month,
    vendor_id,
    payment_type,
    count(*) AS trip_count,
    sum(total_amount) AS total_revenue,
    avg(tip_amount) AS avg_tip
FROM trips
GROUP BY CUBE (pickup_month, vendor_id, payment_type)
HAVING count(*) > 0
