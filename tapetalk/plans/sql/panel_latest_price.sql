-- uses: live_prices
SELECT symbol, round(arg_max(decimal_price, timestamp), 2)::DOUBLE AS price, max(timestamp) AS as_of
FROM live_prices
GROUP BY symbol
