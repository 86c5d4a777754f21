-- The orders that become ready. Where `is_plain`, the figures can't depend on when the notice goes out.
-- needs: change_messages
WITH headers AS (
    SELECT row_id, min(num_product) AS num_product, count(DISTINCT [num_product]) = 1 AS agree
    FROM change_messages WHERE table_name = 'orders' AND op IN ('r', 'c') GROUP BY row_id
), lines AS (
    SELECT row_id, count(DISTINCT product_id) AS n, count(*) AS n_versions, sum(subtotal) AS amount
    FROM (SELECT DISTINCT row_id, product_id, subtotal FROM change_messages
        WHERE table_name = 'order_details' AND op IN ('r', 'c'))
    GROUP BY row_id
)
SELECT row_id AS order_id, num_product, coalesce(n, 0) AS lines_seen, coalesce(amount, 0)::BIGINT AS order_total,
    agree AND num_product = lines_seen AND num_product = coalesce(n_versions, 0) AS is_plain
FROM headers LEFT JOIN lines USING (row_id) WHERE lines_seen >= num_product
