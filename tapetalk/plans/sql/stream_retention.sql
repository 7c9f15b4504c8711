-- uses: trades_in=logged_trades, submissions_in=logged_submissions, comments_in=logged_comments
-- uses: submission_writes, comment_writes
WITH writes AS (
    SELECT 'prices' AS store, s AS ticker, date_trunc('second', make_timestamp(t * 1000)) AS event_time, '' AS id,
           received_at
    FROM trades_in
    UNION ALL SELECT 'submissions', ticker, created_utc, id, received_at FROM submission_writes
    UNION ALL SELECT 'comments', ticker, created_utc, id, received_at FROM comment_writes
), sweeps AS (
    SELECT day, swept_at, swept_at - INTERVAL 7 DAY AS expiry,
           lag(swept_at) OVER (ORDER BY day) - INTERVAL 7 DAY AS expiry_before
    FROM (SELECT received_at::DATE AS day, max(received_at) AS swept_at FROM checked_messages GROUP BY ALL)
), counts AS (
    SELECT day, store, count(*) FILTER (written_at <= expiry AND written_at > expiry_before) AS expired,
           count(*) FILTER (written_at > expiry) AS kept, min(written_at) FILTER (written_at > expiry) AS oldest
    FROM (SELECT day, expiry, expiry_before, store, ticker, event_time, id, max(received_at) AS written_at
          FROM sweeps JOIN writes ON received_at <= swept_at GROUP BY ALL)
    GROUP BY day, store
)
SELECT day, store, swept_at, coalesce(expired, 0) AS expired_rows, coalesce(kept, 0) AS kept_rows,
       oldest AS oldest_kept_write
FROM (SELECT *, unnest(['prices', 'submissions', 'comments']) AS store FROM sweeps) LEFT JOIN counts USING (day, store)
