SELECT ref_month, failed_rules, count(*) AS row_count, sum(total_amount) AS stated_revenue
FROM rejected_rows
GROUP BY ALL
