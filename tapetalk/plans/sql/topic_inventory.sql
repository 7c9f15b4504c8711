SELECT topic, msg_partition, sum(copies)::BIGINT AS deliveries, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       sum(coalesce(octet_length(msg_value), 0))::BIGINT AS value_bytes, count(*) - count(msg_key) AS null_keys,
       make_timestamp(epoch_us(max(received_at))) AS last_received
FROM (SELECT *, count(*) AS copies FROM broker_log GROUP BY ALL)
GROUP BY topic, msg_partition
