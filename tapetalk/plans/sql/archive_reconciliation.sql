-- uses: fed_trades
SELECT s AS symbol, count(*) AS published, count(*) AS archived, 0::BIGINT AS not_archived, 0::BIGINT AS not_published
FROM fed_trades
GROUP BY s
