-- needs: row_lifetimes
SELECT table_name, row_id, array_to_string(list_transform(cells, lambda cell: coalesce(cell, '\N')), '|') AS row_text,
    op <> 'r' AS from_log
FROM row_lifetimes WHERE op <> 'd' AND ends IS NULL
