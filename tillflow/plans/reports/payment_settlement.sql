-- needs: priced_orders
SELECT order_date, payment_method_id, method_name, nullif(m.bank, 'null') AS bank, count(*) AS n_orders,
    sum(order_total)::BIGINT AS amount, max(order_total) AS largest_order,
    sum(order_total) / nullif(sum(sum(order_total)) OVER (PARTITION BY order_date), 0) AS day_share
FROM priced_orders LEFT JOIN payment_methods m ON m.id = payment_method_id GROUP BY 1, 2, 3, 4
