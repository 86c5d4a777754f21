-- needs: logged_changes
WITH steps AS (
    SELECT row_id, seq, op, committed_at, img.orders.status AS to_status, lag(op, 1, 'd') OVER w <> 'd' AS was_live,
        lag(img.orders.status) OVER w AS from_status
    FROM logged_changes WHERE table_name = 'orders' WINDOW w AS (PARTITION BY row_id ORDER BY seq)
), entries AS (
    SELECT *, floor(epoch(committed_at - lag(committed_at) OVER (PARTITION BY row_id ORDER BY seq)))::BIGINT AS wait
    FROM steps WHERE op = 'c' OR (op = 'u' AND (NOT was_live OR from_status IS DISTINCT FROM to_status))
)
SELECT from_status, to_status, count(*) AS n_transitions,
    list(wait ORDER BY wait)[(count(*) + 1) // 2] AS median_wait,
    list(wait ORDER BY wait)[(95 * count(*) + 99) // 100] AS p95_wait, max(wait) AS max_wait
FROM entries WHERE op = 'u' AND was_live GROUP BY from_status, to_status
