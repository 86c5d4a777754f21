-- The row versions, each with the place where a later change of its row, or a delete of a line's parent, `ends` it.
-- needs: row_versions
SELECT *, least(
    (SELECT min(place) FROM row_versions later
        WHERE (later.table_name, later.row_id, later.line_id) = (v.table_name, v.row_id, v.line_id) AND later.place > v.place),
    (SELECT min(place) FROM row_versions parent WHERE v.table_name = 'order_details' AND parent.op = 'd'
        AND parent.table_name = 'orders' AND parent.row_id = v.row_id AND parent.place > v.place),
    (SELECT min(place) FROM row_versions parent WHERE v.table_name = 'order_details' AND parent.op = 'd'
        AND parent.table_name = 'products' AND parent.row_id = v.line_id AND parent.place > v.place)
) AS ends
FROM row_versions v
