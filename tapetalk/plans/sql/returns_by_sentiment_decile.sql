-- uses: comment_price_impact
SELECT decile, count(*) AS comments, min(body_sentiment_score) AS min_score, max(body_sentiment_score) AS max_score,
       median(return_30m) AS median_return, avg((return_30m > 0)::INT) AS up_share
FROM (SELECT *, (1 + 10 * (rank() OVER (ORDER BY body_sentiment_score) - 1) // count(*) OVER ())::INT AS decile
      FROM comment_price_impact WHERE return_30m IS NOT NULL)
GROUP BY decile
