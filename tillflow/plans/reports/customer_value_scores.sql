-- needs: priced_orders
WITH buyers AS (
    SELECT customer_id, ((SELECT max(order_date) FROM priced_orders) - max(order_date))::INT AS recency_days,
        count(*) AS n_orders, sum(order_total)::BIGINT AS spend
    FROM priced_orders GROUP BY customer_id
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM buyers
