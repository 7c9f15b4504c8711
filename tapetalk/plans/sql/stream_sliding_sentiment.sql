-- uses: store_comments
SELECT ticker, tick, count(*) AS comments, avg(body_sentiment_score) AS mean_sentiment
FROM (SELECT *, time_bucket(INTERVAL 30 SECOND, created_utc) + to_seconds(30 * unnest(range(62))) AS tick
      FROM (SELECT ticker, created_utc, body_sentiment_score FROM store_comments))
WHERE created_utc > tick - INTERVAL 30 MINUTE AND created_utc <= tick
GROUP BY ticker, tick
