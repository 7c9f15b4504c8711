-- uses: store_comments
WITH ranked AS (
    SELECT created_utc::DATE AS day, ticker,
           (row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, ticker))::INT AS place,
           count(*) AS comments, avg(body_sentiment_score) AS mean_sentiment
    FROM store_comments GROUP BY day, ticker
)
SELECT a.*, coalesce(b.comments, 0) AS previous_comments, b.place AS previous_place
FROM ranked a LEFT JOIN ranked b ON b.ticker = a.ticker AND b.day = a.day - 1
WHERE a.place <= 10
