-- uses: store_trade_tape
SELECT symbol, date_trunc('minute', trade_time) AS minute, first(price ORDER BY trade_time, seq) AS open_price,
       max(price) AS high_price, min(price) AS low_price, last(price ORDER BY trade_time, seq) AS close_price,
       count(*) AS trades, sum(volume) AS volume, sum(price * volume) / sum(volume) AS vwap
FROM store_trade_tape
GROUP BY ALL
