-- uses: comment_writes, plain_scores
SELECT ticker, created_utc, id, body, coalesce(a.mood, 0) AS body_sentiment_score, subreddit, submissionid,
       submissiontitle, coalesce(b.mood, 0) AS submissiontitle_sentiment_score,
       submissionselftext, coalesce(c.mood, 0) AS submissionselftext_sentiment_score,
       score, submission_tickers, received_at AS written_at
FROM comment_writes
LEFT JOIN plain_scores a ON a.text_id = md5(body)
LEFT JOIN plain_scores b ON b.text_id = md5(submissiontitle)
LEFT JOIN plain_scores c ON c.text_id = md5(submissionselftext)
QUALIFY row_number() OVER (PARTITION BY ticker, created_utc, id ORDER BY received_at DESC, delivery DESC) = 1
