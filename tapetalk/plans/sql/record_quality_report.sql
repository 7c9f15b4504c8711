-- uses: trades_in, submissions_in, comments_in
SELECT source, received_at::DATE AS day, count(*) AS records, count(*) FILTER (nth > 1) AS repeats,
       count(*) FILTER (event_time > received_at) AS future_times, count(*) FILTER (all_text IS NULL) AS null_texts,
       count(*) FILTER (bad) AS bad_numbers
FROM (SELECT 'trades' AS source, received_at, row_number() OVER (PARTITION BY s, t, p, v ORDER BY received_at, seq) AS nth,
             make_timestamp(t * 1000) AS event_time, s AS all_text, p <= 0 OR v <= 0 AS bad
      FROM trades_in
      UNION ALL
      SELECT 'submissions', received_at, row_number() OVER (PARTITION BY id ORDER BY received_at, seq), created_utc,
             subreddit || name || id || title || selftext, num_comments < 0 OR upvote_ratio < 0 OR upvote_ratio > 1
      FROM submissions_in
      UNION ALL
      SELECT 'comments', received_at, row_number() OVER (PARTITION BY id ORDER BY received_at, seq), created_utc,
             id || body || subreddit || submissionid || submissiontitle || submissionselftext, false
      FROM comments_in)
GROUP BY source, day
