-- needs: change_messages
WITH used AS (
    SELECT *, min(committed_at) OVER (PARTITION BY row_id) AS first_seen, max(committed_at) OVER () AS clock
    FROM change_messages
    WHERE table_name IN ('orders', 'order_details') AND op IN ('r', 'c') AND committed_at IS NOT NULL
), in_time AS (
    SELECT row_id AS order_id, first_seen, min(num_product) FILTER (table_name = 'orders') AS num_product,
        count(DISTINCT product_id) FILTER (table_name = 'order_details') AS lines_seen
    FROM used WHERE committed_at <= first_seen + INTERVAL 1 HOUR AND first_seen + INTERVAL 1 HOUR < clock GROUP BY ALL
)
SELECT *, CASE WHEN num_product IS NULL THEN 'no_header' ELSE 'lines_missing' END AS reason
FROM in_time WHERE num_product IS NULL OR num_product > lines_seen
