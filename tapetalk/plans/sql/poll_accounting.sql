-- uses: publish_posts
SELECT day, feed, outcome, count(*) AS polls
FROM (
    SELECT make_timestamp(epoch_us(received_at))::DATE AS day, feed,
           CASE WHEN seq IN (SELECT seq FROM publish_posts) THEN 'published'
                WHEN id IS NULL THEN 'empty_poll'
                WHEN created_utc < (SELECT epoch_us(min(received_at)) / 1e6 FROM forum_polls) THEN 'backlog'
                WHEN lower(subreddit) NOT IN (SELECT lower(subreddit) FROM followed_forums) THEN 'not_followed'
                WHEN feed NOT IN ('submission', 'comment') THEN 'unknown_feed'
                WHEN subreddit || created_utc || score IS NULL THEN 'missing_field'
                WHEN if(feed = 'comment', body || submissionid,
                        name || title || selftext || upvote_ratio || num_comments) IS NULL THEN 'missing_field'
                WHEN created_utc >= 2147483648 THEN 'bad_time'
                ELSE 'missing_parent' END AS outcome
    FROM forum_polls
)
GROUP BY ALL
