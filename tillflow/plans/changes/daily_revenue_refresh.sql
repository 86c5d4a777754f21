-- needs: order_changes_merge, detail_changes_merge
WITH old AS (
    SELECT store_id, ordered_at::DATE AS order_date, count(DISTINCT id) AS n, sum(subtotal) AS amount
    FROM order_headers LEFT JOIN order_details ON order_id = id GROUP BY ALL
), new AS (
    SELECT store_id, ordered_at::DATE AS order_date, count(DISTINCT id) AS n, sum(subtotal) AS amount
    FROM order_changes_merge LEFT JOIN detail_changes_merge ON order_id = id
    WHERE store_id IS NOT NULL AND ordered_at IS NOT NULL GROUP BY ALL
)
SELECT store_id, order_date, coalesce(old.n, 0) AS old_orders, coalesce(new.n, 0) AS new_orders,
    coalesce(old.amount, 0)::BIGINT AS old_revenue, coalesce(new.amount, 0)::BIGINT AS new_revenue
FROM old FULL JOIN new USING (store_id, order_date) WHERE old_orders <> new_orders OR old_revenue <> new_revenue
