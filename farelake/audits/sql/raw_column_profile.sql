WITH cells AS (
    SELECT ref_month, column_name, coalesce(trim(cell, ' '), '') AS field
    FROM raw_trips UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        vendorid, passenger_count, trip_distance, pickup_longitude, pickup_latitude, ratecodeid,
        dropoff_longitude, dropoff_latitude, payment_type, fare_amount, surcharge_amount,
        tip_amount, tolls_amount, total_amount
    ))
), numbers AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(field AS DOUBLE))
            THEN try_cast(field AS DOUBLE)
        END AS number
    FROM cells
)
SELECT
    ref_month,
    column_name,
    count(*) AS row_count,
    count(*) FILTER (field = '') AS missing_count,
    row_count - missing_count - count(number) AS unreadable_count,
    count(DISTINCT number) AS distinct_count,
    min(number) AS min_value,
    max(number) AS max_value
FROM numbers
GROUP BY ref_month, column_name
