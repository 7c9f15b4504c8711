-- uses: store_comments, text_words
WITH counts AS (
    SELECT ticker, word, count(*) AS comments, sum(count(*)) OVER (PARTITION BY word) AS anywhere
    FROM (SELECT DISTINCT ticker, created_utc, id, lower(token) AS word
          FROM store_comments JOIN text_words ON text_id = md5(body))
    GROUP BY ticker, word
), sizes AS (
    SELECT ticker, count(*) AS ticker_rows, sum(count(*)) OVER () AS all_rows FROM store_comments GROUP BY ticker
)
SELECT ticker, word,
       (row_number() OVER (PARTITION BY ticker ORDER BY comments / anywhere DESC, comments DESC, word))::INT AS place,
       comments, comments * all_rows / (ticker_rows * anywhere) AS lift
FROM counts JOIN sizes USING (ticker)
WHERE comments >= 5
QUALIFY place <= 10
