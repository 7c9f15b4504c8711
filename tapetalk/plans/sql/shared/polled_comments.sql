-- The comments to publish, each with its parent's text.
-- uses: new_polls
WITH candidates AS (
    SELECT id, title, selftext, [epoch_us(received_at), seq] AS turn
    FROM forum_polls
    WHERE feed = 'submission' AND title IS NOT NULL AND selftext IS NOT NULL
)
SELECT c.*, p.title AS submissiontitle, p.selftext AS submissionselftext
FROM new_polls c JOIN candidates p ON p.id = c.submissionid
WHERE c.feed = 'comment' AND c.body IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY c.seq
    ORDER BY CASE WHEN turn < [epoch_us(c.received_at), c.seq] THEN turn END DESC NULLS LAST, turn) = 1
