-- The submissions to publish.
-- uses: new_polls
SELECT * FROM new_polls
WHERE feed = 'submission' AND name IS NOT NULL AND title IS NOT NULL AND selftext IS NOT NULL
  AND upvote_ratio IS NOT NULL AND num_comments IS NOT NULL
