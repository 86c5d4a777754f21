-- needs: priced_orders, csv_records
WITH tiers AS (
    SELECT TRY_CAST(r.f[1] AS BIGINT) AS customer_id, lower(r.f[list_position(h.f, 'tier')]) AS tier
    FROM csv_records r JOIN csv_records h
        ON h.file_name = r.file_name AND h.line_no = 1 AND h.target_table = 'customers'
    WHERE r.target_table = 'customers' AND r.line_no <> 1 AND regexp_full_match(r.f[1], '-?[0-9]+') AND tier IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY r.file_name, r.line_no) = 1
)
SELECT tier, order_month, count(DISTINCT customer_id) AS n_customers, count(*) AS n_orders,
    sum(order_total)::BIGINT AS revenue
FROM priced_orders LEFT JOIN tiers USING (customer_id) GROUP BY ALL
