-- uses: store_submissions, store_comments
WITH threads AS (
    SELECT id FROM submission_records WHERE selftext IN ('[deleted]', '[removed]')
    UNION SELECT submissionid FROM comment_records WHERE submissionselftext IN ('[deleted]', '[removed]')
), texts AS (
    SELECT 'selftext' AS field, ticker, created_utc, id, selftext_sentiment_score AS old_score, selftext AS content
    FROM store_submissions WHERE id IN (FROM threads)
    UNION ALL
    SELECT 'submissionselftext', ticker, created_utc, id, submissionselftext_sentiment_score, submissionselftext
    FROM store_comments WHERE submissionid IN (FROM threads)
    UNION ALL
    SELECT 'body', ticker, created_utc, id, body_sentiment_score, body
    FROM store_comments WHERE id IN (SELECT id FROM comment_records WHERE body IN ('[deleted]', '[removed]'))
)
SELECT * EXCLUDE (content) FROM texts WHERE content NOT IN ('', '[deleted]', '[removed]')
