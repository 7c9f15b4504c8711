-- uses: ticker_threads
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY ticker) AS threads FROM ticker_threads
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS shared_threads, a.threads AS threads_a,
       b.threads AS threads_b, count(*) / (a.threads + b.threads - count(*)) AS overlap
FROM sized a JOIN sized b ON a.id = b.id AND a.ticker < b.ticker
GROUP BY a.ticker, b.ticker, a.threads, b.threads
