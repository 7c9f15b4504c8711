-- uses: fed_trades
SELECT seq, item, 'stockprices' AS topic, encode(s) AS msg_key, c, p, s, t, v FROM fed_trades
