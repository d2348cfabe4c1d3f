SELECT
    vendor_id,
    lag(pickup_second) OVER (PARTITION BY vendor_id ORDER BY pickup_second) AS gap_start,
    pickup_second AS gap_end,
    date_diff('second', gap_start, gap_end) AS gap_seconds
FROM trips
WHERE vendor_id IS NOT NULL
QUALIFY gap_seconds > 3 * 3600
