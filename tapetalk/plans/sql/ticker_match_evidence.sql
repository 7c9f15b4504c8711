-- uses: submissions_in, text_matches, forum_matches
SELECT seq, 'title' AS field, rule, term, ticker, id FROM submissions_in JOIN text_matches ON text_id = md5(title)
UNION ALL
SELECT seq, 'selftext', rule, term, ticker, id FROM submissions_in JOIN text_matches ON text_id = md5(selftext)
UNION ALL
SELECT seq, 'subreddit', 'forum', term, ticker, id FROM submissions_in JOIN forum_matches USING (subreddit)
