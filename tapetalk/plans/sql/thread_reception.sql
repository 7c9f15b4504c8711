-- uses: submissions_in, scored_comments, plain_scores
WITH titles AS (
    SELECT id AS submissionid, coalesce(mood, 0) AS title_sentiment, created_utc AS opened
    FROM submissions_in LEFT JOIN plain_scores ON text_id = md5(title)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, seq DESC) = 1
)
SELECT submissionid, title_sentiment, count(mood) AS comments, avg(mood) AS mean_sentiment,
       max(mood) - min(mood) AS sentiment_range, count(*) FILTER (mood > 0) AS positive_comments,
       count(*) FILTER (mood < 0) AS negative_comments, date_diff('second', opened, min(created_utc)) AS first_reply_seconds
FROM titles FULL JOIN scored_comments USING (submissionid)
GROUP BY submissionid, title_sentiment, opened
