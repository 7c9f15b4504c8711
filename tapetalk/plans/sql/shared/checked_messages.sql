-- Each message of the JSON log once, with its object and the reason to reject it, if any.
WITH parsed AS (
    SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
           if(encode(text) = msg_value AND json_valid(text) AND regexp_matches(text, '^\s*[{]'), text, NULL) AS j
    FROM (SELECT DISTINCT *, decode(msg_value, 'replace') AS text FROM broker_log)
), typed AS (
    SELECT *,
           list_filter(json_keys(j), lambda k: json_type(j, k) = 'VARCHAR') AS strings,
           list_filter(json_keys(j), lambda k: json_type(j, k) IN ('DOUBLE', 'BIGINT', 'UBIGINT')) AS numbers,
           list_filter(numbers, lambda k: json_type(j, k) != 'DOUBLE' AND try_cast(j ->> k AS BIGINT) IS NOT NULL) AS longs,
           list_filter(longs, lambda k: try_cast(j ->> k AS INT) IS NOT NULL) AS ints
    FROM parsed
)
SELECT topic, msg_partition, msg_offset, received_at, msg_value, j, [msg_partition, msg_offset] AS delivery,
       CASE WHEN topic NOT IN ('stockprices', 'redditsubmissions', 'redditcomments') THEN 'unknown_topic'
            WHEN msg_value IS NULL THEN 'null_value'
            WHEN j IS NULL THEN 'malformed'
            WHEN NOT CASE topic
                WHEN 'stockprices' THEN strings @> ['s'] AND numbers @> ['p', 'v'] AND longs @> ['t']
                    AND coalesce(json_type(j, 'c'), 'NULL') IN ('NULL', 'ARRAY')
                    AND ['VARCHAR', 'NULL'] @> json_type(j, '$.c[*]')
                WHEN 'redditsubmissions' THEN strings @> ['subreddit', 'name', 'id', 'title', 'selftext']
                    AND numbers @> ['upvote_ratio'] AND ints @> ['num_comments', 'score', 'created_utc']
                ELSE strings @> ['id', 'body', 'subreddit', 'submissionID', 'submissionTitle', 'submissionSelfText']
                    AND ints @> ['created_utc', 'score'] END THEN 'bad_field' END AS reason
FROM typed
