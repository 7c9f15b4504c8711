-- The polls of followed forums whose post is not older than the first poll.
SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at,
                  make_timestamp(trunc(created_utc)::BIGINT * 1000000) AS created_utc),
       [seq] AS delivery
FROM forum_polls
WHERE id IS NOT NULL AND score IS NOT NULL AND lower(subreddit) IN (SELECT lower(subreddit) FROM followed_forums)
  AND created_utc < 2147483648 AND created_utc >= (SELECT epoch_us(min(received_at)) / 1e6 FROM forum_polls)
