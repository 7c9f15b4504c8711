-- uses: checked_messages
WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY topic) AS messages
    FROM checked_messages WHERE reason IS NULL OR reason = 'bad_field'
)
SELECT topic, field,
       list_contains(CASE topic
           WHEN 'stockprices' THEN ['c', 'p', 's', 't', 'v']
           WHEN 'redditsubmissions' THEN ['subreddit', 'name', 'id', 'title', 'selftext', 'upvote_ratio',
                                          'num_comments', 'score', 'created_utc']
           ELSE ['id', 'body', 'created_utc', 'subreddit', 'submissionID', 'submissionTitle', 'submissionSelfText',
                 'score'] END, field) AS declared,
       count(*) AS present, count(*) FILTER (json_type(j, field) = 'NULL') AS null_values,
       messages - count(*) AS absent, min(received_at) AS first_seen
FROM (SELECT *, unnest(list_distinct(json_keys(j))) AS field FROM objects)
GROUP BY topic, field, messages
