-- uses: live_prices
SELECT symbol, timestamp, price, round(decimal_price, 2)::DOUBLE AS shown_price
FROM live_prices
WHERE timestamp >= now - INTERVAL 120 MINUTE
