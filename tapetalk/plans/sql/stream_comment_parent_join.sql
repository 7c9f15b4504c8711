SELECT c.seq, c.id, c.submissionid, p.seq AS parent_seq, p.title AS submissiontitle, p.selftext AS submissionselftext
FROM forum_polls c
LEFT JOIN forum_polls p
  ON p.feed = 'submission' AND p.id = c.submissionid
 AND epoch_us(p.received_at) - epoch_us(c.received_at) BETWEEN -604800000000 AND 3600000000
WHERE c.feed = 'comment' AND c.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY p.received_at, p.seq) = 1
