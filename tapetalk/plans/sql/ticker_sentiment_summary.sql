-- uses: store_submissions, store_comments
SELECT ticker, count(title_sentiment_score) AS submissions, count(body_sentiment_score) AS comments,
       avg(title_sentiment_score) AS mean_title, avg(selftext_sentiment_score) AS mean_selftext,
       avg(body_sentiment_score) AS mean_body,
       sum(body_sentiment_score * greatest(score, 1))
           / sum(greatest(score, 1)) FILTER (body_sentiment_score IS NOT NULL) AS weighted_body,
       count(*) FILTER (body_sentiment_score > 0) AS positive_comments,
       count(*) FILTER (body_sentiment_score < 0) AS negative_comments
FROM (SELECT * FROM store_submissions UNION ALL BY NAME SELECT * FROM store_comments)
GROUP BY ticker
