-- uses: plain_scores
SELECT seq, id, coalesce(matched_words, 0) AS matched_words, coalesce(mood, 0) AS sentiment_score
FROM comment_records LEFT JOIN plain_scores ON text_id = md5(body)
