-- uses: trades_in=fed_trades, store_trades
SELECT symbol, timestamp AS quote_time, price, lead(timestamp) OVER w AS previous_time, lead(price) OVER w AS previous_price,
       round(price::VARCHAR::DECIMAL(37, 20) - previous_price::VARCHAR::DECIMAL(37, 20), 4)::DOUBLE AS price_change
FROM store_trades
WINDOW w AS (PARTITION BY symbol ORDER BY timestamp DESC)
QUALIFY row_number() OVER w = 1
