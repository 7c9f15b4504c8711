-- The valid comments of the JSON log.
-- uses: checked_messages
SELECT received_at, delivery, make_timestamp((j ->> 'created_utc')::BIGINT * 1000000) AS created_utc,
       unnest(from_json(j, '{"id": "VARCHAR", "body": "VARCHAR", "subreddit": "VARCHAR", "submissionID": "VARCHAR",
                             "submissionTitle": "VARCHAR", "submissionSelfText": "VARCHAR", "score": "INT"}'))
FROM checked_messages
WHERE topic = 'redditcomments' AND reason IS NULL
