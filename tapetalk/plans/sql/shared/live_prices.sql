-- The price rows written in the week before the last arrival.
-- uses: trades_in, store_trades
SELECT *, price::VARCHAR::DECIMAL(37, 20) AS decimal_price
FROM store_trades, (SELECT max(received_at) AS now FROM trades_in)
WHERE written_at > now - INTERVAL 604800 SECOND
