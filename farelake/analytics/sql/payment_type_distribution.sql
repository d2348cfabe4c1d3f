SELECT
    pickup_month,
    payment_type,
    count(*) AS trip_count,
    (sum(tip_millionths + 5000) // (10000 * count(*))) / 100 AS avg_tip,
    ((sum(total_millionths) + 5000) // 10000) / 100 AS total_revenue,
    CASE WHEN payment_type > 0 THEN [
        'Cartao de credito', 'Dinheiro', 'Sem cobranca', 'Disputa', 'Desconhecido', 'Viagem anulada'
    ][payment_type] END AS payment_type_label
FROM trips
GROUP BY ALL
