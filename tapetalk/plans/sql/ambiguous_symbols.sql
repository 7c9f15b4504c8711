-- Per symbol, the threads that it matches, and those in which nothing else points to the company.
-- uses: ticker_match_evidence
WITH threads AS (
    SELECT ticker, e.id, bool_or(rule = 'symbol') AS by_symbol,
           bool_or(rule != 'symbol' OR list_contains(
               regexp_extract_all(concat_ws(' ', title, selftext), '[$][\p{L}\p{N}_]+'), '$' || ticker)) AS confirmed
    FROM ticker_match_evidence e JOIN submission_records USING (seq)
    GROUP BY ALL
), spellings AS (
    SELECT id, unnest(regexp_extract_all(concat_ws(' ', title, selftext), '[\p{L}\p{N}_]+')) AS word
    FROM submission_records
)
SELECT ticker, count(*) AS symbol_threads, count(*) FILTER (NOT confirmed) AS unconfirmed_threads,
       (SELECT count(DISTINCT id) FROM spellings WHERE word = lower(ticker)) AS plain_word_threads
FROM threads WHERE by_symbol GROUP BY ticker
