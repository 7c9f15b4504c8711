-- uses: panel_sentiment_gauge, panel_latest_price, panel_price_change, panel_comment_count
-- uses: panel_price_series, panel_volume_series, panel_comment_sentiment
SELECT panel, label, event_time, reading
FROM (SELECT ticker, 'sentiment_gauge' AS panel,
             unnest(['most_recent', 'avg_30m', 'avg_60m', 'avg_120m', 'avg_480m']) AS label, NULL::TIMESTAMP AS event_time,
             unnest([most_recent, avg_30m, avg_60m, avg_120m, avg_480m]) AS reading
      FROM panel_sentiment_gauge
      UNION ALL SELECT symbol, 'latest_price', '', as_of, price FROM panel_latest_price
      UNION ALL SELECT symbol, 'price_change', '', NULL, price_change FROM panel_price_change
      UNION ALL SELECT ticker, 'comment_count', '', NULL, cnt FROM panel_comment_count
      UNION ALL SELECT symbol, 'price_series', '', timestamp, price FROM panel_price_series
      UNION ALL SELECT symbol, 'volume_series', '', timestamp, volume FROM panel_volume_series
      UNION ALL SELECT ticker, 'comment_sentiment', id, created_utc, body_sentiment_score FROM panel_comment_sentiment)
WHERE ticker = 'ZORV'
