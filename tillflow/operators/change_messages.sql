-- The change messages, numbered in log order.
-- needs: decoded_messages
SELECT *, row_number() OVER (ORDER BY log_file, log_pos, log_row, op <> 'r', topic, msg_partition, msg_offset) AS seq
FROM decoded_messages WHERE reason IS NULL
