-- uses: store_trade_tape, store_comments
SELECT *
FROM (SELECT symbol AS ticker, time_bucket(INTERVAL 5 MINUTE, trade_time) AS window_start,
             first(price ORDER BY trade_time, seq) AS open_price, last(price ORDER BY trade_time, seq) AS close_price,
             sum(volume) AS volume
      FROM store_trade_tape GROUP BY ALL)
JOIN (SELECT ticker, time_bucket(INTERVAL 5 MINUTE, created_utc) AS window_start, count(*) AS comments,
             avg(body_sentiment_score) AS mean_sentiment
      FROM store_comments GROUP BY ALL) USING (ticker, window_start)
