-- needs: priced_entries
WITH classified AS (
    SELECT *, CASE WHEN product_id IS NULL OR quantity IS NULL THEN 'null_value'
        WHEN unit_price IS NULL THEN 'unknown_product' WHEN overflows THEN 'overflow' END AS problem
    FROM priced_entries
)
SELECT request_no, line_no, order_id, product_id, product_name, quantity, unit_price,
    CASE WHEN problem IS NULL THEN amount::INT END AS subtotal, 0 AS discount_percent, false AS is_suggestion, problem
FROM classified
