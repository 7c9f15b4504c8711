-- uses: submission_writes, plain_scores
SELECT ticker, created_utc, id, name, title, coalesce(a.mood, 0) AS title_sentiment_score,
       selftext, coalesce(b.mood, 0) AS selftext_sentiment_score, subreddit, upvote_ratio::DOUBLE AS upvote_ratio,
       num_comments, score, submission_tickers, received_at AS written_at
FROM submission_writes
LEFT JOIN plain_scores a ON a.text_id = md5(title)
LEFT JOIN plain_scores b ON b.text_id = md5(selftext)
QUALIFY row_number() OVER (PARTITION BY ticker, created_utc, id ORDER BY received_at DESC, delivery DESC) = 1
