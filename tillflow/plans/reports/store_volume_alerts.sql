WITH calendar AS (
    SELECT store_id, unnest(generate_series(
        min(ordered_at::DATE), (SELECT max(ordered_at::DATE) FROM order_headers), INTERVAL 1 DAY))::DATE AS order_date
    FROM order_headers GROUP BY store_id
), days AS (
    SELECT c.store_id, order_date, count(h.id) AS n_orders
    FROM calendar c LEFT JOIN order_headers h ON h.store_id = c.store_id AND h.ordered_at::DATE = order_date
    GROUP BY ALL
), baselined AS (
    SELECT *, sum(n_orders) OVER w AS total, sum(n_orders * n_orders) OVER w AS squares FROM days
    WINDOW w AS (PARTITION BY store_id ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER w = 28
)
SELECT store_id, order_date, n_orders, total / 28 AS mean_orders, sqrt(28 * squares - total * total) / 28 AS sd_orders,
    CASE WHEN 28 * n_orders > total THEN 'high' ELSE 'low' END AS direction
FROM baselined
WHERE (28 * n_orders - total) * (28 * n_orders - total) > 9 * (28 * squares - total * total)
    AND abs(28 * n_orders - total) >= 84
