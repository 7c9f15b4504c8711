-- uses: live_comments
SELECT ticker, created_utc, id, body, body_sentiment_score, subreddit, legend_index, colour
FROM live_comments LEFT JOIN forum_colours USING (subreddit)
WHERE created_utc >= now - INTERVAL 180 MINUTE
