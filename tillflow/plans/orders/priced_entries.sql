-- Each basket entry with its catalog price and exact amount.
WITH entries AS (
    SELECT request_no, order_id, generate_subscripts(basket, 1)::INT AS line_no, unnest(basket) AS entry
    FROM order_requests
)
SELECT request_no, line_no, order_id, entry.product_id AS product_id, p.name AS product_name,
    entry.quantity AS quantity, p.unit_price, p.unit_price::HUGEINT * entry.quantity AS amount,
    coalesce(entry.quantity NOT BETWEEN -2147483648 AND 2147483647 OR amount NOT BETWEEN -2147483648 AND 2147483647,
        false) AS overflows
FROM entries LEFT JOIN products p ON p.id = entry.product_id
