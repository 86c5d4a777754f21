-- needs: change_messages
WITH inserted AS (
    SELECT * FROM change_messages WHERE op = 'c'
    QUALIFY seq = min(seq) OVER (PARTITION BY table_name, row_id, product_id)
)
SELECT h.store_id, date_trunc('hour', h.ordered_at) AS window_start, count(DISTINCT h.row_id) AS n_orders,
    count(l.seq) AS n_lines, coalesce(sum(l.subtotal), 0)::BIGINT AS revenue
FROM inserted h LEFT JOIN inserted l ON l.row_id = h.row_id AND l.table_name = 'order_details'
WHERE h.table_name = 'orders' AND h.store_id IS NOT NULL AND h.ordered_at IS NOT NULL GROUP BY ALL
