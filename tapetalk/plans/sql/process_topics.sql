-- uses: trades_in=logged_trades, submissions_in=logged_submissions, comments_in=logged_comments
-- uses: store_trades, store_submissions, store_comments
SELECT 'prices' AS store, symbol AS ticker, timestamp AS event_time, '' AS id, written_at, price, volume,
       NULL::DOUBLE AS title_score, NULL::DOUBLE AS selftext_score, NULL::DOUBLE AS body_score
FROM store_trades
UNION ALL
SELECT 'submissions', ticker, created_utc, id, written_at, NULL, NULL, title_sentiment_score, selftext_sentiment_score, NULL
FROM store_submissions
UNION ALL
SELECT 'comments', ticker, created_utc, id, written_at, NULL, NULL,
       submissiontitle_sentiment_score, submissionselftext_sentiment_score, body_sentiment_score
FROM store_comments
