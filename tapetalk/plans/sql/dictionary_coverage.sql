-- uses: ticker_threads
SELECT *, CASE WHEN NOT listed THEN 'unlisted' WHEN trade_rows > 0 AND threads > 0 THEN 'active'
               WHEN trade_rows > 0 THEN 'traded_only' WHEN threads > 0 THEN 'discussed_only' ELSE 'silent' END AS status
FROM (SELECT symbol, symbol IN (SELECT ticker FROM tickers WHERE ticker != '') AS listed,
             (SELECT count(*) FROM trade_records WHERE s = symbol) AS trade_rows,
             (SELECT count(*) FROM ticker_threads WHERE ticker = symbol) AS threads
      FROM (SELECT ticker AS symbol FROM tickers WHERE ticker != '' UNION SELECT s FROM trade_records))
