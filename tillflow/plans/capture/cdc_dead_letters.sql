-- needs: decoded_messages
SELECT topic, msg_partition, msg_offset, msg_key, reason FROM decoded_messages WHERE reason IS NOT NULL
