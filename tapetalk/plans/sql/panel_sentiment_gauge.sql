-- uses: live_comments
SELECT ticker, first(body_sentiment_score ORDER BY created_utc DESC, id DESC) AS most_recent,
       avg(body_sentiment_score) FILTER (created_utc > now - INTERVAL 30 MINUTE) AS avg_30m,
       avg(body_sentiment_score) FILTER (created_utc > now - INTERVAL 60 MINUTE) AS avg_60m,
       avg(body_sentiment_score) FILTER (created_utc > now - INTERVAL 120 MINUTE) AS avg_120m,
       avg(body_sentiment_score) FILTER (created_utc > now - INTERVAL 480 MINUTE) AS avg_480m,
       CASE WHEN most_recent >= 0.7 THEN 'red' WHEN most_recent >= 0.4 THEN 'orange' ELSE 'green' END AS band
FROM live_comments
GROUP BY ticker
