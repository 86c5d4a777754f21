-- needs: priced_orders
WITH days AS (
    SELECT store_id, order_date, count(*) AS n_orders, count(DISTINCT customer_id) AS n_customers,
        sum(order_total)::BIGINT AS revenue
    FROM priced_orders GROUP BY ALL
)
SELECT d.*, (sum(e.revenue) FILTER (e.order_date >= d.order_date - 6))::BIGINT AS revenue_7d,
    (sum(e.revenue) FILTER (e.order_date >= date_trunc('month', d.order_date)))::BIGINT AS revenue_mtd
FROM days d JOIN days e ON e.store_id = d.store_id AND e.order_date <= d.order_date GROUP BY ALL
