-- uses: store_trade_tape, store_comments
WITH sessions AS (
    SELECT symbol, trade_time::DATE AS day, first(price ORDER BY trade_time, seq) AS open_price,
           last(price ORDER BY trade_time, seq) AS close_price
    FROM store_trade_tape
    WHERE trade_time::TIME >= TIME '14:30' AND trade_time::TIME < TIME '21:00' AND isodow(trade_time) <= 5
    GROUP BY ALL
), gaps AS (
    SELECT *, lag(day) OVER days + TIME '21:00' AS closed_at, lag(close_price) OVER days AS previous_close
    FROM sessions
    WINDOW days AS (PARTITION BY symbol ORDER BY day)
)
SELECT symbol AS ticker, day, previous_close, open_price, open_price / previous_close - 1 AS gap,
       count(c.id) AS comments, avg(body_sentiment_score) AS mean_sentiment
FROM gaps
LEFT JOIN store_comments c ON c.ticker = symbol AND created_utc >= closed_at AND created_utc < day + TIME '14:30'
WHERE previous_close IS NOT NULL
GROUP BY symbol, day, previous_close, open_price
