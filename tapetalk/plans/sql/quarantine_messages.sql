-- uses: checked_messages
SELECT topic, msg_partition, msg_offset, received_at, msg_value, reason FROM checked_messages WHERE reason IS NOT NULL
