-- The comment rows written in the week before the last arrival.
-- uses: comments_in, store_comments
SELECT *
FROM store_comments, (SELECT max(received_at) AS now FROM comments_in)
WHERE written_at > now - INTERVAL 604800 SECOND
