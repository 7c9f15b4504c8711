-- uses: scored_comments, text_matches
SELECT ticker, basis, count(*) AS comments, avg(mood) AS mean_sentiment
FROM (SELECT id, mood, ticker, if(count(*) = 2, 'both', min(source)) AS basis
      FROM (SELECT id, mood, unnest(submission_tickers) AS ticker, 'thread' AS source FROM scored_comments
            UNION
            SELECT id, mood, ticker, 'body' FROM scored_comments JOIN text_matches ON text_id = md5(body))
      GROUP BY id, mood, ticker)
GROUP BY ticker, basis
