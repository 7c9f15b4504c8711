-- One row per submission record and ticker.
-- uses: submissions_in, thread_tickers
SELECT *, unnest(submission_tickers) AS ticker
FROM submissions_in JOIN thread_tickers ON thread = [md5(title), md5(selftext), subreddit]
