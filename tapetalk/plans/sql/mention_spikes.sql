-- uses: store_comments
WITH counts AS (
    SELECT ticker, date_trunc('hour', created_utc) AS hour, count(*) AS comments FROM store_comments GROUP BY ALL
)
SELECT a.ticker, a.hour, a.comments, avg(coalesce(b.comments, 0)) AS baseline_mean,
       stddev_pop(coalesce(b.comments, 0)) AS baseline_sd
FROM (SELECT *, hour - to_hours(unnest(range(1, 25))) AS earlier FROM counts WHERE comments >= 5) a
LEFT JOIN counts b ON b.ticker = a.ticker AND b.hour = a.earlier
GROUP BY a.ticker, a.hour, a.comments
HAVING a.comments > baseline_mean + 3 * baseline_sd + 1e-9
