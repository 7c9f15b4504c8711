-- uses: ticker_threads, ticker_co_mentions
WITH RECURSIVE links AS (
    SELECT unnest([ticker_a, ticker_b]) AS one, unnest([ticker_b, ticker_a]) AS other
    FROM ticker_co_mentions WHERE shared_threads >= 2 AND 21 * shared_threads >= threads_a + threads_b
), reach AS (
    SELECT DISTINCT ticker, ticker AS reached FROM ticker_threads
    UNION
    SELECT ticker, other FROM reach JOIN links ON one = reached
)
SELECT ticker, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ticker
