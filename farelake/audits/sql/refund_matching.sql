WITH counted AS (
    SELECT
        vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, total_amount,
        count(*) AS copies
    FROM typed_rows
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT
    refund.* RENAME (copies AS refund_rows),
    coalesce(charge.copies, 0) AS charge_rows,
    charge.copies IS NOT NULL AS is_matched
FROM counted AS refund
LEFT JOIN counted AS charge
    ON charge.vendor_id IS NOT DISTINCT FROM refund.vendor_id
    AND charge.tpep_pickup_datetime = refund.tpep_pickup_datetime
    AND charge.tpep_dropoff_datetime = refund.tpep_dropoff_datetime
    AND charge.trip_distance IS NOT DISTINCT FROM refund.trip_distance
    AND charge.total_amount = -refund.total_amount
WHERE refund.total_amount < 0
