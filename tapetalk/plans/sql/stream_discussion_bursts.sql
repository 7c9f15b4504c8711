-- uses: scored_comments
WITH paused AS (
    SELECT *, epoch(created_utc) - epoch(lag(created_utc) OVER (PARTITION BY submissionid ORDER BY created_utc)) AS pause
    FROM scored_comments
)
SELECT submissionid, min(created_utc) AS burst_start, max(created_utc) AS burst_end, count(*) AS comments,
       avg(mood) AS mean_sentiment
FROM (SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY submissionid ORDER BY created_utc) AS burst FROM paused)
GROUP BY submissionid, burst
