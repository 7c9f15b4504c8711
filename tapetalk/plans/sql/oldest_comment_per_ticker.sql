-- uses: live_comments
SELECT ticker, created_utc, id, body_sentiment_score
FROM live_comments
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY created_utc, id) = 1
