-- uses: live_prices
SELECT symbol, round(newest[1] - newest[2], 4)::DOUBLE AS price_change,
       CASE sign(price_change) WHEN -1 THEN 'red' WHEN 0 THEN 'blue' WHEN 1 THEN 'green' END AS band
FROM (SELECT symbol, list(decimal_price ORDER BY timestamp DESC) AS newest FROM live_prices GROUP BY symbol)
