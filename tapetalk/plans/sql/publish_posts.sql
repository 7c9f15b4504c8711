-- uses: polled_submissions, polled_comments
SELECT seq, 'redditsubmissions' AS topic, encode(id) AS msg_key, id, subreddit, score,
       epoch(created_utc)::INT AS created_utc, title, selftext, NULL::VARCHAR AS body, NULL::VARCHAR AS submissionid
FROM polled_submissions
UNION ALL
SELECT seq, 'redditcomments', encode(id), id, subreddit, score,
       epoch(created_utc)::INT, submissiontitle, submissionselftext, body, submissionid
FROM polled_comments
