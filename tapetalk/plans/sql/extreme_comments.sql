-- uses: store_comments
SELECT ticker, created_utc::DATE AS day, if(body_sentiment_score > 0, 'positive', 'negative') AS side,
       (row_number() OVER (PARTITION BY ticker, day, side
                           ORDER BY abs(body_sentiment_score) DESC, score DESC, created_utc, id))::INT AS place,
       id, created_utc, body, body_sentiment_score
FROM store_comments
WHERE body_sentiment_score != 0
QUALIFY place <= 3
