-- uses: store_trade_tape, store_comments
WITH closing AS (
    SELECT symbol, trade_time, arg_max(price, seq) AS price FROM store_trade_tape GROUP BY ALL
)
SELECT ticker, created_utc, id, body_sentiment_score, a.price, a.trade_time AS price_time,
       if(b.trade_time > created_utc, b.price / a.price - 1, NULL) AS return_30m,
       if(c.trade_time > created_utc, c.price / a.price - 1, NULL) AS return_120m
FROM store_comments
ASOF LEFT JOIN closing a ON a.symbol = ticker AND a.trade_time <= created_utc
ASOF LEFT JOIN closing b ON b.symbol = ticker AND b.trade_time <= created_utc + INTERVAL 30 MINUTE
ASOF LEFT JOIN closing c ON c.symbol = ticker AND c.trade_time <= created_utc + INTERVAL 120 MINUTE
