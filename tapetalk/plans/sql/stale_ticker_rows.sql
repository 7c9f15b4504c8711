-- uses: submission_writes, comment_writes
WITH writes AS (
    SELECT 'submissions' AS store, ticker, created_utc, id, received_at,
           seq IN (SELECT last(seq ORDER BY received_at, seq) FROM submission_records GROUP BY id) AS is_newest
    FROM submission_writes
    UNION ALL
    SELECT 'comments', ticker, created_utc, id, received_at,
           seq IN (SELECT last(seq ORDER BY received_at, seq) FROM comment_records GROUP BY id)
    FROM comment_writes
)
SELECT store, ticker, sum(n)::BIGINT AS stored_rows, sum(if(is_stale, n, 0))::BIGINT AS stale_rows,
       max(written_at) FILTER (is_stale) AS last_stale_write
FROM (SELECT store, ticker, count(DISTINCT created_utc) AS n, max(received_at) AS written_at,
             NOT bool_or(is_newest) AS is_stale
      FROM writes GROUP BY store, ticker, id)
GROUP BY store, ticker
