-- uses: trades_in=logged_trades, submissions_in=logged_submissions, comments_in=logged_comments
-- uses: submission_writes, comment_writes
WITH writes AS (
    SELECT 'stockprices' AS topic, s AS ticker, date_trunc('second', make_timestamp(t * 1000)) AS event_time, '' AS id,
           received_at, delivery
    FROM trades_in
    UNION ALL SELECT 'redditsubmissions', ticker, created_utc, id, received_at, delivery FROM submission_writes
    UNION ALL SELECT 'redditcomments', ticker, created_utc, id, received_at, delivery FROM comment_writes
), wins AS (
    SELECT topic, delivery, count(*) FILTER (place = 1) AS won
    FROM (SELECT *, row_number() OVER (PARTITION BY topic, ticker, event_time, id
                                       ORDER BY received_at DESC, delivery DESC) AS place
          FROM writes)
    GROUP BY topic, delivery
)
SELECT topic, received_at::DATE AS day,
       CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN won IS NULL THEN 'no_ticker'
            WHEN won > 0 THEN 'stored' ELSE 'overwritten' END AS outcome,
       count(*) AS messages, sum(coalesce(won, 0))::BIGINT AS stored_rows
FROM checked_messages LEFT JOIN wins USING (topic, delivery)
GROUP BY ALL
