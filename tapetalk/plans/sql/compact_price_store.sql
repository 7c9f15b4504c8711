-- uses: trades_in, store_trades
SELECT symbol, day, appended_rows, kept_rows, first_time, last_time, kept_volume
FROM (SELECT s AS symbol, make_timestamp(t * 1000)::DATE AS day, count(*) AS appended_rows FROM trades_in GROUP BY ALL)
JOIN (SELECT symbol, timestamp::DATE AS day, count(*) AS kept_rows, min(timestamp) AS first_time,
             max(timestamp) AS last_time, sum(volume) AS kept_volume
      FROM store_trades GROUP BY ALL) USING (symbol, day)
