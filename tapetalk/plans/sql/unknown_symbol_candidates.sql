-- uses: submissions_in, comments_in
WITH tags AS (
    SELECT kind, id, created_utc, unnest(regexp_extract_all(text, '\$([\p{L}\p{N}_]+)', 1)) AS tag
    FROM (SELECT 'submission' AS kind, id, created_utc, unnest([title, selftext]) AS text FROM submissions_in
          UNION ALL SELECT 'comment', id, created_utc, body FROM comments_in)
), listed AS (
    SELECT DISTINCT ticker FROM tickers
)
SELECT tag, if(ticker IS NULL, 'unlisted', 'too_long') AS reason,
       count(DISTINCT id) FILTER (kind = 'submission') AS submissions,
       count(DISTINCT id) FILTER (kind = 'comment') AS comments, min(created_utc) AS first_seen
FROM tags LEFT JOIN listed ON tag = ticker
WHERE regexp_full_match(tag, '[A-Z]+') AND (ticker IS NULL OR length(tag) > 4)
GROUP BY tag, ticker
