-- uses: store_trade_tape
WITH coded AS (
    SELECT symbol, volume, sum(volume) OVER (PARTITION BY symbol) AS total,
           list_distinct(list_filter(conditions, lambda code: code != '')) AS codes
    FROM store_trade_tape
)
SELECT symbol, code, count(*) AS trades, sum(volume) AS volume, sum(volume) / min(total) AS volume_share
FROM (SELECT *, unnest(if(len(codes) > 0, codes, [''])) AS code FROM coded)
GROUP BY symbol, code
