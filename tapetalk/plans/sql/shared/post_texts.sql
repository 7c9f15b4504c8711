-- Every text of every post, once.
-- uses: submissions_in, comments_in
SELECT unnest([title, selftext]) AS text FROM submissions_in
UNION
SELECT unnest([body, submissiontitle, submissionselftext]) FROM comments_in
