-- uses: store_trades
WITH ticks AS (
    SELECT symbol, first_time,
           unnest(generate_series(time_bucket(INTERVAL 5 MINUTE, first_time), last_time, INTERVAL 5 MINUTE)) AS tick
    FROM (SELECT symbol, min(timestamp) AS first_time, max(timestamp) AS last_time
          FROM store_trades GROUP BY symbol, timestamp::DATE)
)
SELECT t.symbol, tick, price, date_diff('second', p.timestamp, tick) AS age_seconds
FROM ticks t ASOF JOIN store_trades p ON p.symbol = t.symbol AND p.timestamp <= tick
WHERE tick >= first_time
