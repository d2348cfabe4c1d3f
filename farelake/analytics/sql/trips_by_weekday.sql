SELECT
    pickup_month,
    pickup_dayofweek,
    count(*) AS trip_count,
    [
        'Domingo', 'Segunda-feira', 'Terca-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira',
        'Sabado'
    ][pickup_dayofweek] AS weekday_name
FROM trips
GROUP BY ALL
