-- uses: trades_in
SELECT s AS symbol, date_trunc('second', make_timestamp(t * 1000)) AS timestamp, p AS price, v AS volume,
       c AS conditions, received_at AS written_at
FROM trades_in
QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY received_at DESC, delivery DESC) = 1
