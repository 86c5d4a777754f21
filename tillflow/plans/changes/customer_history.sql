-- needs: logged_changes
WITH events AS (
    SELECT id, name, phone_number, 0 AS seq, 'c' AS op, NULL::TIMESTAMP AS committed_at FROM customers
    UNION ALL SELECT img.customers.id, img.customers.name, img.customers.phone_number, seq, op, committed_at
    FROM logged_changes WHERE table_name = 'customers'
), turns AS (
    SELECT * FROM events WINDOW w AS (PARTITION BY id ORDER BY seq)
    QUALIFY op = 'd' OR lag(op, 1, 'd') OVER w = 'd'
        OR lag(name) OVER w IS DISTINCT FROM name OR lag(phone_number) OVER w IS DISTINCT FROM phone_number
)
SELECT id, (count(*) FILTER (op <> 'd') OVER w)::INT AS version_no, name, phone_number, committed_at AS valid_from,
    lead(committed_at) OVER w AS valid_to, lead(op) OVER w IS NULL AS is_current,
    CASE WHEN lead(op) OVER w = 'd' THEN 'delete' WHEN lead(op) OVER w IS NOT NULL THEN 'update' END AS closed_by
FROM turns WINDOW w AS (PARTITION BY id ORDER BY seq) QUALIFY op <> 'd'
