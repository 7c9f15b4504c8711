-- uses: store_comments
SELECT ticker, count(*) AS cnt, max(created_utc) AS last_created FROM store_comments GROUP BY ticker
