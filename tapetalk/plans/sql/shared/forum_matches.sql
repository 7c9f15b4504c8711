-- The company names inside each forum's name.
-- uses: submissions_in, comments_in, company_names
SELECT subreddit, name AS term, ticker
FROM (SELECT subreddit FROM submissions_in UNION SELECT subreddit FROM comments_in)
JOIN company_names ON contains(lower(subreddit), lower(name))
