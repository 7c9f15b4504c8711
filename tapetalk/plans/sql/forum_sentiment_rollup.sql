-- uses: scored_comments
WITH named AS (
    SELECT id, submissionid, mood, created_utc::DATE AS day, unnest(submission_tickers) AS ticker, lower(subreddit) AS forum
    FROM scored_comments
)
SELECT day, level, ticker, forum, count(*) AS comments, count(DISTINCT submissionid) AS threads, avg(mood) AS mean_sentiment
FROM (SELECT 'ticker_forum' AS level, * FROM named
      UNION SELECT 'ticker', * REPLACE ('*' AS forum) FROM named
      UNION SELECT 'forum', * REPLACE ('*' AS ticker) FROM named
      UNION SELECT 'all', * REPLACE ('*' AS ticker, '*' AS forum) FROM named)
GROUP BY ALL
