SELECT make_timestamp(lag(micros) OVER w) AS silent_from, make_timestamp(micros) AS silent_to,
       (micros - lag(micros) OVER w) / 1e6 AS seconds, frames AS frames_at_return
FROM (SELECT epoch_us(received_at) AS micros, count(*) AS frames FROM trade_feed GROUP BY micros)
WINDOW w AS (ORDER BY micros)
QUALIFY seconds > 300
