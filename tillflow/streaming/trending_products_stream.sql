-- needs: logged_changes
WITH sales AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, committed_at) - back * INTERVAL 15 MINUTE AS window_start,
        line_id AS product_id, sum(img.order_details.quantity)::BIGINT AS units, count(*) AS n_lines
    FROM logged_changes, range(4) AS quarters(back)
    WHERE table_name = 'order_details' AND op = 'c' AND img.order_details.quantity > 0 GROUP BY ALL
)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY units DESC, product_id))::INT AS sales_rank,
    product_id, units, n_lines
FROM sales QUALIFY sales_rank <= 5
