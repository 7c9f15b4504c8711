-- uses: trades_in=fed_trades, submissions_in=polled_submissions, comments_in=polled_comments
-- uses: store_trades, store_submissions, store_comments
WITH clock AS (
    SELECT make_timestamp(epoch_us(max(received_at))) AS now, now - INTERVAL 604800 SECOND AS expiry
    FROM (SELECT received_at FROM trade_feed UNION ALL SELECT received_at FROM forum_polls)
), quotes AS (
    SELECT symbol AS ticker, arg_max(price, timestamp) AS price, max(timestamp) AS price_time,
           list(price::VARCHAR::DECIMAL(37, 20) ORDER BY timestamp DESC) AS newest
    FROM store_trades, clock WHERE written_at > expiry GROUP BY symbol
), threads AS (
    SELECT ticker, count(*) AS submissions FROM store_submissions, clock WHERE written_at > expiry GROUP BY ticker
), talk AS (
    SELECT ticker, count(*) AS comments, avg(body_sentiment_score) FILTER (created_utc > now - INTERVAL 480 MINUTE) AS avg_480m
    FROM store_comments, clock WHERE written_at > expiry GROUP BY ticker
)
SELECT ticker, price, price_time, round(newest[1] - newest[2], 4)::DOUBLE AS price_change,
       coalesce(submissions, 0) AS submissions, coalesce(comments, 0) AS comments, avg_480m
FROM quotes FULL JOIN threads USING (ticker) FULL JOIN talk USING (ticker)
