-- uses: store_trades, store_submissions, store_comments
WITH clock AS (
    SELECT max(received_at) - INTERVAL 604800 SECOND AS expiry
    FROM (SELECT received_at FROM trades_in UNION ALL SELECT received_at FROM submissions_in
          UNION ALL SELECT received_at FROM comments_in)
)
SELECT store, ticker, count(*) FILTER (written_at > expiry) AS kept_rows,
       count(*) FILTER (written_at <= expiry) AS expired_rows,
       min(written_at) FILTER (written_at > expiry) AS oldest_kept_write
FROM (SELECT 'prices' AS store, symbol AS ticker, written_at FROM store_trades
      UNION ALL SELECT 'submissions', ticker, written_at FROM store_submissions
      UNION ALL SELECT 'comments', ticker, written_at FROM store_comments), clock
GROUP BY store, ticker
