-- uses: live_prices
SELECT symbol, timestamp, volume, round(volume) AS shown_volume
FROM live_prices
WHERE timestamp >= now - INTERVAL 120 MINUTE
