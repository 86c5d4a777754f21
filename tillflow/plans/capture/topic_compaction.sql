SELECT *, CASE WHEN msg_key IS NULL THEN 0 ELSE count(*) OVER same_key - 1 END AS n_superseded
FROM topic_messages
WINDOW same_key AS (PARTITION BY topic, msg_partition, msg_key)
QUALIFY msg_key IS NULL OR (msg_offset = max(msg_offset) OVER same_key AND msg_value IS NOT NULL)
