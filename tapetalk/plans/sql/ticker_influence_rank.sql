-- uses: ticker_threads, ticker_co_mentions
WITH RECURSIVE nodes AS (
    SELECT ticker, count(*) OVER () AS n FROM ticker_threads GROUP BY ticker
), links AS (
    SELECT unnest([ticker_a, ticker_b]) AS giver, unnest([ticker_b, ticker_a]) AS taker, shared_threads
    FROM ticker_co_mentions
), flows AS (
    SELECT giver, taker, shared_threads / sum(shared_threads) OVER (PARTITION BY giver) AS part FROM links
    UNION ALL
    SELECT a.ticker, b.ticker, 1 / a.n FROM nodes a, nodes b WHERE a.ticker NOT IN (SELECT giver FROM links)
), ranks AS (
    SELECT 0 AS step, n, ticker, 1 / n AS influence FROM nodes
    UNION ALL
    SELECT step + 1, n, taker, 0.15 / n + 0.85 * sum(influence * part)
    FROM ranks JOIN flows ON giver = ticker WHERE step < 200 GROUP BY step, n, taker
)
SELECT ticker, (SELECT count(*) FROM links WHERE giver = ticker) AS neighbours, influence FROM ranks WHERE step = 200
