-- uses: submissions_in, thread_tickers
SELECT seq, id, coalesce(submission_tickers, []) AS submission_tickers
FROM submissions_in LEFT JOIN thread_tickers ON thread = [md5(title), md5(selftext), subreddit]
