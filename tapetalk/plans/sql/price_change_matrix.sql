-- uses: store_trades
PIVOT (SELECT symbol, timestamp::DATE AS day, strftime(timestamp, 'h%H') AS clock,
              round(arg_max(price, timestamp)::VARCHAR::DECIMAL(37, 20)
                    - arg_min(price, timestamp)::VARCHAR::DECIMAL(37, 20), 4)::DOUBLE AS change
       FROM store_trades GROUP BY ALL)
ON clock IN ('h00', 'h01', 'h02', 'h03', 'h04', 'h05', 'h06', 'h07', 'h08', 'h09', 'h10', 'h11',
             'h12', 'h13', 'h14', 'h15', 'h16', 'h17', 'h18', 'h19', 'h20', 'h21', 'h22', 'h23')
USING max(change)
GROUP BY symbol, day
