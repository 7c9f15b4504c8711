-- The valid submissions of the JSON log.
-- uses: checked_messages
SELECT received_at, delivery, make_timestamp((j ->> 'created_utc')::BIGINT * 1000000) AS created_utc,
       unnest(from_json(j, '{"subreddit": "VARCHAR", "name": "VARCHAR", "id": "VARCHAR", "title": "VARCHAR",
                             "selftext": "VARCHAR", "upvote_ratio": "FLOAT", "num_comments": "INT", "score": "INT"}'))
FROM checked_messages
WHERE topic = 'redditsubmissions' AND reason IS NULL
