SELECT
    *,
    sum(revenue) OVER (PARTITION BY date_trunc('month', pickup_date) ORDER BY pickup_date)
        AS month_to_date_revenue,
    avg(revenue) OVER (ORDER BY pickup_date RANGE INTERVAL 6 DAY PRECEDING) AS avg_revenue_7d
FROM calendar_days
