SELECT topic, msg_partition, lag(msg_offset) OVER w + 1 AS first_missing, msg_offset - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing, lag(arrival) OVER w AS before_at, arrival AS after_at
FROM (SELECT DISTINCT topic, msg_partition, msg_offset, make_timestamp(epoch_us(received_at)) AS arrival FROM broker_log)
WINDOW w AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY missing > 0
