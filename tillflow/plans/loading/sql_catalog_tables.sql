-- needs: row_versions
WITH inserts AS (
    SELECT table_name, row_id, place, op,
        CASE WHEN op = 'r' THEN cells WHEN table_name = 'orders' THEN cells[:6] || [NULL]
            ELSE cells[:3] || ['0', cells[5], '0'] END AS cells
    FROM row_versions WHERE op = 'r' OR op = 'c' AND table_name IN ('orders', 'order_details')
)
SELECT table_name, row_id, array_to_string(list_transform(cells, lambda cell: coalesce(cell, '\N')), '|') AS row_text
FROM inserts WHERE op = 'r' OR list_count(cells) = 6
QUALIFY table_name <> 'orders' OR op = 'r' OR row_number() OVER (PARTITION BY table_name, row_id ORDER BY place) = 1
