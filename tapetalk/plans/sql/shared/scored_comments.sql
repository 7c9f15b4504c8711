-- The last version of each comment with its score and its thread's tickers.
-- uses: latest_comments, plain_scores, thread_tickers
SELECT c.*, coalesce(mood, 0) AS mood, coalesce(matched_words, 0) AS matched_words,
       coalesce(submission_tickers, []) AS submission_tickers
FROM latest_comments c
LEFT JOIN plain_scores ON text_id = md5(body)
LEFT JOIN thread_tickers ON thread = [md5(submissiontitle), md5(submissionselftext), subreddit]
