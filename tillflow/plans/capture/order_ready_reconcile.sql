-- needs: first_order_parts
WITH lines AS (
    SELECT row_id, count(*) AS n, sum(subtotal) AS amount FROM first_order_parts WHERE table_name = 'order_details'
    GROUP BY row_id
)
SELECT row_id AS order_id, h.seq IS NOT NULL AS has_header, num_product, coalesce(n, 0) AS lines_seen,
    coalesce(amount, 0)::BIGINT AS order_total, coalesce(lines_seen >= num_product, false) AS ready,
    CASE WHEN num_product IS NOT NULL THEN greatest(num_product - lines_seen, 0) END AS n_missing
FROM (SELECT * FROM first_order_parts WHERE table_name = 'orders') h FULL JOIN lines USING (row_id)
