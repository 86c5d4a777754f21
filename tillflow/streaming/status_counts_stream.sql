-- needs: change_messages
SELECT store_id, status, count(*) AS n_orders, coalesce(sum(num_product), 0)::BIGINT AS n_products
FROM (SELECT * FROM change_messages WHERE table_name = 'orders' QUALIFY seq = max(seq) OVER (PARTITION BY row_id))
WHERE op <> 'd' GROUP BY ALL
