SELECT
    source_file,
    ref_month,
    pickup_month,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY source_file) AS file_share,
    date_diff(
        'month', try_cast(ref_month || '-01' AS DATE), (pickup_month || '-01')::DATE
    )::INTEGER AS month_offset
FROM judged_rows
GROUP BY source_file, ref_month, pickup_month
