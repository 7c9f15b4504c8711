-- uses: scored_comments
SELECT *, matched_words / nullif(words, 0) AS coverage
FROM (SELECT lower(subreddit) AS forum, created_utc::DATE AS day, count(*) AS comments,
             count(*) FILTER (matched_words = 0) AS unscored_comments,
             sum(len(regexp_extract_all(coalesce(body, ''), '[\p{L}\p{N}_]+')))::BIGINT AS words,
             sum(matched_words)::BIGINT AS matched_words
      FROM scored_comments GROUP BY forum, day)
