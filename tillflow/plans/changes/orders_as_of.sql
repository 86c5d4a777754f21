-- needs: logged_changes
WITH events AS (
    SELECT id, store_id, status, num_product, 0 AS seq, 'c' AS op, DATE '0001-01-01' AS known_from FROM order_headers
    UNION ALL SELECT row_id, img.orders.store_id, img.orders.status, img.orders.num_product, seq, op, committed_at::DATE
    FROM logged_changes WHERE table_name = 'orders'
), states AS (
    SELECT * FROM events
    JOIN (SELECT DISTINCT known_from AS as_of_date FROM events WHERE seq > 0) ON known_from <= as_of_date
    QUALIFY seq = max(seq) OVER (PARTITION BY as_of_date, id)
)
SELECT as_of_date, store_id, status, count(*) AS n_orders, coalesce(sum(num_product), 0)::BIGINT AS n_products
FROM states WHERE op <> 'd' GROUP BY ALL
