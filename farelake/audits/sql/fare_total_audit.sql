WITH cents AS (
    SELECT pickup_month, vendor_id, (round(COLUMNS('_amount$')::DECIMAL(28, 9), 2) * 100)::BIGINT
    FROM trips
), gaps AS (
    SELECT *, total_amount - fare_amount - surcharge_amount - tip_amount - tolls_amount AS gap
    FROM cents
)
SELECT
    pickup_month,
    vendor_id,
    count(*) AS trip_count,
    count(*) FILTER (gap IS NULL) AS unchecked_count,
    count(*) FILTER (gap <> 0) AS mismatch_count,
    coalesce(sum(gap) FILTER (gap > 0), 0)::BIGINT AS overcharged_cents,
    coalesce(sum(-gap) FILTER (gap < 0), 0)::BIGINT AS undercharged_cents,
    count(*) FILTER (tolls_amount < 0) AS negative_toll_count
FROM gaps
GROUP BY ALL
