SELECT * FROM revenue_by_period
