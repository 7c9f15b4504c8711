-- uses: store_trade_tape
SELECT seq, symbol, trade_time, price, (near[(len(near) + 1) // 2] + near[len(near) // 2 + 1]) / 2 AS local_median,
       price / local_median AS ratio
FROM (SELECT *, list_sort(list(price) OVER (PARTITION BY symbol, trade_time::DATE ORDER BY trade_time, seq
                                            ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)) AS near
      FROM store_trade_tape)
WHERE len(near) >= 4 AND (ratio < 0.8 OR ratio > 1.2)
