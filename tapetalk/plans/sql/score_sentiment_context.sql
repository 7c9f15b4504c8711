-- uses: context_scores
SELECT seq, id, coalesce(mood, 0) AS sentiment_score
FROM comment_records LEFT JOIN context_scores ON text_id = md5(body)
