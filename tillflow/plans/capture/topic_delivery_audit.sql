-- needs: decoded_messages
WITH marked AS (
    SELECT *, count(*) OVER (PARTITION BY topic, msg_partition, msg_key) AS key_messages,
        row_number() OVER (PARTITION BY topic, msg_partition, msg_key, msg_value ORDER BY msg_offset) AS delivery,
        CASE WHEN reason IS NULL THEN [log_file, log_pos, log_row] END AS place,
        max(place) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) AS reached
    FROM decoded_messages
)
SELECT topic, msg_partition, count(*) AS n_messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) FILTER (msg_value IS NULL) AS n_tombstones, count(DISTINCT msg_key) AS n_keys,
    coalesce(max(key_messages) FILTER (msg_key IS NOT NULL), 0) AS top_key_messages,
    count(*) FILTER (msg_value IS NOT NULL AND delivery > 1) AS n_redelivered,
    count(*) FILTER (place < reached) AS n_out_of_order
FROM marked GROUP BY topic, msg_partition
