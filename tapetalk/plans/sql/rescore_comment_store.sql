-- uses: store_comments, context_scores
SELECT ticker, created_utc::DATE AS day, count(*) AS comments,
       count(*) FILTER (body_sentiment_score != coalesce(a.mood, 0)
                        OR submissiontitle_sentiment_score != coalesce(b.mood, 0)
                        OR submissionselftext_sentiment_score != coalesce(c.mood, 0)) AS changed_rows,
       count(*) FILTER (body_sentiment_score * a.mood < 0) AS flipped_rows,
       avg(body_sentiment_score) AS old_mean, avg(coalesce(a.mood, 0)) AS new_mean
FROM store_comments
LEFT JOIN context_scores a ON a.text_id = md5(body)
LEFT JOIN context_scores b ON b.text_id = md5(submissiontitle)
LEFT JOIN context_scores c ON c.text_id = md5(submissionselftext)
GROUP BY ALL
