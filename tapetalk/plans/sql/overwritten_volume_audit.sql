-- uses: store_trade_tape, store_trades
SELECT symbol, day, tape_trades, tape_volume, coalesce(kept, 0) AS stored_rows, coalesce(total, 0) AS stored_volume,
       stored_volume / tape_volume AS kept_share
FROM (SELECT symbol, trade_time::DATE AS day, count(*) AS tape_trades, sum(volume) AS tape_volume
      FROM store_trade_tape GROUP BY ALL)
LEFT JOIN (SELECT symbol, timestamp::DATE AS day, count(*) AS kept, sum(volume) AS total
           FROM store_trades WHERE price > 0 AND volume > 0 GROUP BY ALL) USING (symbol, day)
