-- uses: trades_in, comments_in, comment_writes, plain_scores
WITH moments AS (
    SELECT k::INTEGER AS refresh, make_timestamp(a + k * (b - a) // 20) AS now
    FROM (SELECT min(epoch_us(received_at)) AS a, max(epoch_us(received_at)) AS b
          FROM (SELECT received_at FROM trades_in UNION ALL SELECT received_at FROM comments_in)), range(1, 21) AS ks(k)
), prices AS (
    SELECT refresh, now, s AS ticker, date_trunc('second', make_timestamp(t * 1000)) AS time, p, v,
           p::VARCHAR::DECIMAL(37, 20) AS decimal_price, time >= now - INTERVAL 120 MINUTE AS is_charted
    FROM moments JOIN trades_in ON received_at <= now AND received_at > now - INTERVAL 7 DAY
    QUALIFY row_number() OVER (PARTITION BY refresh, s, time ORDER BY received_at DESC, seq DESC) = 1
), comments AS (
    SELECT refresh, now, ticker, created_utc, id, coalesce(mood, 0) AS mood
    FROM moments JOIN comment_writes ON received_at <= now AND received_at > now - INTERVAL 7 DAY
    LEFT JOIN plain_scores ON text_id = md5(body)
    QUALIFY row_number() OVER (PARTITION BY refresh, ticker, created_utc, id ORDER BY received_at DESC, seq DESC) = 1
), trading AS (
    SELECT refresh, ticker, now, list(decimal_price ORDER BY time DESC) AS newest, count(*) FILTER (is_charted) AS points,
           max(p) FILTER (is_charted) AS series_high, max(v) FILTER (is_charted) AS peak_volume
    FROM prices GROUP BY ALL
), talk AS (
    SELECT refresh, ticker, now, first(mood ORDER BY created_utc DESC, id DESC) AS most_recent,
           avg(mood) FILTER (created_utc > now - INTERVAL 30 MINUTE) AS avg_30m,
           avg(mood) FILTER (created_utc > now - INTERVAL 60 MINUTE) AS avg_60m,
           avg(mood) FILTER (created_utc > now - INTERVAL 120 MINUTE) AS avg_120m,
           avg(mood) FILTER (created_utc > now - INTERVAL 480 MINUTE) AS avg_480m,
           count(*) AS n, count(*) FILTER (created_utc >= now - INTERVAL 180 MINUTE) AS listed
    FROM comments GROUP BY refresh, ticker, now
)
SELECT refresh, ticker, now AS refreshed_at, round(newest[1], 2)::DOUBLE AS price,
       round(newest[1] - newest[2], 4)::DOUBLE AS price_change, most_recent, avg_30m, avg_60m, avg_120m, avg_480m,
       coalesce(n, 0) AS cnt, coalesce(listed, 0) AS listed_comments, coalesce(points, 0) AS series_points,
       series_high, peak_volume
FROM trading FULL JOIN talk USING (refresh, ticker, now)
