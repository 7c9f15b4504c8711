-- uses: store_submissions
SELECT ticker, string_agg(DISTINCT forum, '+' ORDER BY forum) AS subscription,
       coalesce(string_agg(DISTINCT forum, '+' ORDER BY forum) FILTER (NOT followed), '') AS unfollowed,
       count(*) AS submissions, count(*) FILTER (NOT followed) AS missed_submissions
FROM (SELECT ticker, lower(subreddit) AS forum, forum IN (SELECT lower(subreddit) FROM followed_forums) AS followed
      FROM store_submissions)
GROUP BY ticker
