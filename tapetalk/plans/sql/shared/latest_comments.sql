-- The last delivered record of each comment.
-- uses: comments_in
SELECT * FROM comments_in
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, seq DESC) = 1
