-- uses: store_trade_tape
SELECT symbol, trade_time::DATE AS day, first(price ORDER BY trade_time, seq) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY trade_time, seq) AS close_price, count(*) AS trades,
       sum(volume) AS volume, sum(price * volume) / sum(volume) AS vwap,
       sqrt(coalesce(sum(pow(ln(price / earlier), 2)), 0)) AS realized_volatility, max(1 - price / peak) AS max_drawdown
FROM (SELECT *, lag(price) OVER w AS earlier, max(price) OVER w AS peak
      FROM store_trade_tape
      WINDOW w AS (PARTITION BY symbol, trade_time::DATE ORDER BY trade_time, seq))
GROUP BY symbol, day
