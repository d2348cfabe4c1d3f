WITH months AS (
    SELECT
        pickup_month,
        date_trunc('month', pickup_date) AS first_day,
        count(*) AS trip_count,
        sum(total_amount) AS revenue
    FROM trips
    GROUP BY ALL
)
SELECT
    this.pickup_month,
    this.trip_count,
    this.revenue AS total_revenue,
    this.trip_count / prior_month.trip_count AS trips_vs_prior_month,
    this.revenue / nullif(prior_month.revenue, 0) AS revenue_vs_prior_month,
    this.trip_count / prior_year.trip_count AS trips_vs_prior_year,
    this.revenue / nullif(prior_year.revenue, 0) AS revenue_vs_prior_year
FROM months AS this
LEFT JOIN months AS prior_month ON prior_month.first_day = this.first_day - INTERVAL 1 MONTH
LEFT JOIN months AS prior_year ON prior_year.first_day = this.first_day - INTERVAL 1 YEAR
