-- uses: hourly_ticker_facts, ticker_co_mentions
WITH pairs AS (
    SELECT a.ticker AS symbol_a, b.ticker AS symbol_b, count(*) AS hours,
           if(max(a.hour_return) - min(a.hour_return) >= 1e-9 AND max(b.hour_return) - min(b.hour_return) >= 1e-9,
              corr(a.hour_return, b.hour_return), NULL) AS correlation
    FROM hourly_ticker_facts a JOIN hourly_ticker_facts b ON a.hour = b.hour AND a.ticker < b.ticker
    WHERE a.trades > 0 AND b.trades > 0
    GROUP BY a.ticker, b.ticker
)
SELECT pairs.*, coalesce(shared_threads, 0) AS shared_threads
FROM pairs LEFT JOIN ticker_co_mentions ON ticker_a = symbol_a AND ticker_b = symbol_b
WHERE hours >= 10
