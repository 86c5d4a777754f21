SELECT topic, msg_partition, time_bucket(INTERVAL 15 MINUTE, msg_time) AS window_start,
    count(*) AS n_messages, count(*) - count(msg_value) AS n_tombstones,
    coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes, max(msg_offset) AS last_offset
FROM topic_messages
GROUP BY ALL
