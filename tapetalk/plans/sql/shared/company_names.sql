-- Each usable name with the ticker of its last line.
SELECT name, arg_max(ticker, line_no) AS ticker
FROM tickers
WHERE ticker != '' AND name != ''
GROUP BY name
