-- uses: store_trade_tape, store_submissions
SELECT ticker, created_utc, id, title_sentiment_score,
       count(*) FILTER (trade_time < created_utc) AS trades_before,
       coalesce(sum(volume) FILTER (trade_time < created_utc), 0) AS volume_before,
       count(*) FILTER (trade_time >= created_utc) AS trades_after,
       coalesce(sum(volume) FILTER (trade_time >= created_utc), 0) AS volume_after,
       volume_after / nullif(volume_before, 0) AS volume_ratio
FROM store_submissions
LEFT JOIN store_trade_tape
  ON symbol = ticker AND trade_time >= created_utc - INTERVAL 30 MINUTE AND trade_time < created_utc + INTERVAL 30 MINUTE
GROUP BY ticker, created_utc, id, title_sentiment_score
