-- uses: trades_in
SELECT seq, s AS symbol, make_timestamp(t * 1000) AS trade_time, p AS price, v AS volume, c AS conditions, received_at
FROM trades_in
WHERE p > 0 AND v > 0
QUALIFY row_number() OVER (PARTITION BY s, t, p, v ORDER BY received_at, seq) = 1
