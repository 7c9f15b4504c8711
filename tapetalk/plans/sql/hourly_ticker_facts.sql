-- uses: store_trade_tape, store_comments
SELECT ticker, hour, coalesce(trades, 0) AS trades, coalesce(volume, 0) AS volume, open_price, close_price,
       close_price / open_price - 1 AS hour_return, coalesce(comments, 0) AS comments, mean_sentiment
FROM (SELECT symbol AS ticker, date_trunc('hour', trade_time) AS hour, count(*) AS trades, sum(volume) AS volume,
             first(price ORDER BY trade_time, seq) AS open_price, last(price ORDER BY trade_time, seq) AS close_price
      FROM store_trade_tape GROUP BY ALL)
FULL JOIN (SELECT ticker, date_trunc('hour', created_utc) AS hour, count(*) AS comments,
                  avg(body_sentiment_score) AS mean_sentiment
           FROM store_comments GROUP BY ALL) USING (ticker, hour)
