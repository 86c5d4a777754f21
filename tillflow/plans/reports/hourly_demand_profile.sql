WITH hours AS (
    SELECT store_id, ordered_at::DATE AS day, hour(ordered_at)::INT AS hour_of_day, count(*) AS n,
        sum(num_product) AS announced
    FROM order_headers GROUP BY ALL
), calendar AS (
    SELECT isodow(day)::INT AS weekday, count(*) AS n_dates
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM hours) GROUP BY ALL
)
SELECT store_id, weekday, hour_of_day, sum(n)::BIGINT AS n_orders, sum(announced)::BIGINT AS n_products,
    max(n) AS peak_orders, sum(n) / n_dates AS avg_orders
FROM hours JOIN calendar ON weekday = isodow(day) GROUP BY store_id, weekday, hour_of_day, n_dates
