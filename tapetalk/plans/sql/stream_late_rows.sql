-- uses: trades_in
SELECT s AS symbol, date_trunc('hour', make_timestamp(t * 1000)) AS hour, count(*) AS records,
       count(*) FILTER (delay > 5000) AS late_records, count(*) FILTER (delay > 7200000) AS missed_chart,
       max(delay) AS max_delay_ms
FROM (SELECT *, epoch_us(received_at) // 1000 - t AS delay FROM trades_in)
GROUP BY ALL
