-- uses: comments_in, comment_writes, plain_scores, hourly_ticker_facts
WITH signals AS (
    SELECT date_trunc('hour', received_at) + INTERVAL 1 HOUR AS hour, ticker, sum(mood::DECIMAL(8, 4))::DOUBLE AS signal
    FROM comment_writes JOIN plain_scores ON text_id = md5(body)
    WHERE seq IN (SELECT first(seq ORDER BY received_at, seq) FROM comments_in GROUP BY id)
    GROUP BY ALL
), hours AS (
    SELECT hour, count(*) FILTER (signal > 0) AS longs, count(*) FILTER (signal < 0) AS shorts,
           count(hour_return) AS traded, coalesce(sum(weight * hour_return), 0) AS portfolio_return
    FROM (SELECT *, signal / sum(abs(signal)) OVER (PARTITION BY hour) AS weight FROM signals WHERE signal != 0)
    LEFT JOIN hourly_ticker_facts USING (ticker, hour)
    GROUP BY hour
)
SELECT *, greatest(max(total_return) OVER (ORDER BY hour), 0) - total_return AS drawdown
FROM (SELECT *, sum(portfolio_return) OVER (ORDER BY hour) AS total_return FROM hours)
