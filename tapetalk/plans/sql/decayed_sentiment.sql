-- uses: store_comments
SELECT ticker, hour, sum(weight) AS attention, sum(weight * body_sentiment_score) / sum(weight) AS sentiment_index
FROM (SELECT ticker, hour, body_sentiment_score, pow(0.5, (epoch(hour) + 3600 - epoch(created_utc)) / 7200) AS weight
      FROM (SELECT DISTINCT ticker, date_trunc('hour', created_utc) AS hour FROM store_comments)
      JOIN store_comments USING (ticker)
      WHERE created_utc < hour + INTERVAL 1 HOUR)
GROUP BY ticker, hour
