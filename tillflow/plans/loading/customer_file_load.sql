-- needs: classified_lines
SELECT id, name, phone_number, updated_at, false AS is_new FROM customers
UNION ALL
SELECT v[1]::BIGINT, v[2], v[3], TIMESTAMP '2026-06-01', true
FROM classified_lines WHERE target_table = 'customers' AND outcome = 'loaded'
