WITH weekly AS (
    SELECT customer_id, date_trunc('week', ordered_at)::DATE AS week,
        min(date_trunc('week', ordered_at)::DATE) OVER (PARTITION BY customer_id) AS cohort_week
    FROM order_headers
), grid AS (
    SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size,
        unnest(generate_series(0, ((SELECT max(week) FROM weekly) - cohort_week) // 7))::INT AS week_no
    FROM weekly GROUP BY cohort_week
)
SELECT g.cohort_week, week_no, cohort_size, count(DISTINCT customer_id) AS n_active, count(customer_id) AS n_orders,
    n_active / cohort_size AS retention
FROM grid g LEFT JOIN weekly w ON w.cohort_week = g.cohort_week AND w.week = g.cohort_week + 7 * week_no
GROUP BY g.cohort_week, week_no, cohort_size
