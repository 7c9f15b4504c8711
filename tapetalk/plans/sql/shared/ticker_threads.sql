-- The distinct threads of each ticker.
-- uses: store_submissions
SELECT DISTINCT ticker, id FROM store_submissions
