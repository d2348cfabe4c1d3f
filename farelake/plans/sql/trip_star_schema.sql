WITH referred AS (
    SELECT
        unnest(['pickup_date', 'vendor_id', 'ratecode_id', 'payment_type']) AS dimension_name,
        unnest([pickup_date::VARCHAR, vendor_id::VARCHAR, ratecode_id::VARCHAR, payment_type::VARCHAR])
            AS member,
        total_amount
    FROM trips
), mentioned AS (
    SELECT * FROM referred
    UNION ALL BY NAME
    SELECT
        'pickup_date' AS dimension_name,
        (first_day + unnest(range(day(last_day(first_day))))::INTEGER)::VARCHAR AS member
    FROM (SELECT DISTINCT date_trunc('month', pickup_date)::DATE AS first_day FROM trips)
    UNION ALL BY NAME
    SELECT code_set AS dimension_name, code::VARCHAR AS member, label_text
    FROM code_labels
    WHERE locale = 'en' AND code_set IN ('vendor_id', 'ratecode_id', 'payment_type')
    UNION ALL BY NAME
    SELECT unnest(['vendor_id', 'ratecode_id', 'payment_type']) AS dimension_name
)
SELECT
    dimension_name,
    member,
    coalesce(if(dimension_name = 'pickup_date', replace(member, '-', ''), member)::BIGINT, 4294967296)
        AS member_key,
    min(label_text) AS label,
    count(total_amount) AS trip_count,
    coalesce(sum(total_amount), 0) AS total_revenue
FROM mentioned
GROUP BY dimension_name, member
