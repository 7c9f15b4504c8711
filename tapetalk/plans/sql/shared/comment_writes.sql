-- One row per comment record and ticker of its thread.
-- uses: comments_in, thread_tickers
SELECT *, unnest(submission_tickers) AS ticker
FROM comments_in JOIN thread_tickers ON thread = [md5(submissiontitle), md5(submissionselftext), subreddit]
