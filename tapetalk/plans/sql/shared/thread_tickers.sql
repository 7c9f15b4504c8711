-- The sorted tickers of each combination of title, text and forum that has any.
-- uses: submissions_in, comments_in, text_matches, forum_matches
WITH threads AS (
    SELECT [md5(title), md5(selftext), subreddit] AS thread FROM submissions_in
    UNION
    SELECT [md5(submissiontitle), md5(submissionselftext), subreddit] FROM comments_in
)
SELECT thread, list(ticker ORDER BY ticker) AS submission_tickers
FROM (SELECT thread, ticker FROM threads JOIN text_matches ON text_id = thread[1]
      UNION SELECT thread, ticker FROM threads JOIN text_matches ON text_id = thread[2]
      UNION SELECT thread, ticker FROM threads JOIN forum_matches ON subreddit = thread[3])
GROUP BY thread
