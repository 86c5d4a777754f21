-- needs: logged_changes, row_lifetimes
WITH gone AS (
    SELECT table_name, row_id, [log_file, log_pos, log_row] AS place, committed_at, img.orders AS header
    FROM logged_changes WHERE is_last AND op = 'd'
), removed AS (
    SELECT row_id, ends, line_id, cells[5]::BIGINT AS subtotal,
        line_id IN (SELECT row_id FROM gone WHERE table_name = 'products') AS is_withheld
    FROM row_lifetimes WHERE table_name = 'order_details' AND op <> 'd'
)
SELECT g.row_id AS order_id, header.ordered_at, header.store_id, header.customer_id, header.payment_method_id,
    header.num_product, header.status, committed_at AS deleted_at,
    count(*) FILTER (NOT is_withheld) AS n_restored, count(*) FILTER (is_withheld) AS n_withheld,
    coalesce(list(line_id ORDER BY line_id) FILTER (NOT is_withheld), []) AS product_ids,
    coalesce(sum(subtotal) FILTER (NOT is_withheld), 0)::BIGINT AS order_total
FROM gone g LEFT JOIN removed r ON r.row_id = g.row_id AND r.ends = g.place
WHERE table_name = 'orders'
GROUP BY g.row_id, header, committed_at
