-- uses: comments_in, thread_tickers
WITH marked AS (
    SELECT *, [submissiontitle, submissionselftext] IS DISTINCT FROM lag([submissiontitle, submissionselftext]) OVER w AS is_new
    FROM comments_in WINDOW w AS (PARTITION BY submissionid ORDER BY received_at, seq)
), numbered AS (
    SELECT *, (sum(is_new::INT) OVER (PARTITION BY submissionid ORDER BY received_at, seq))::INT AS version FROM marked
), runs AS (
    SELECT *, count(*) OVER (PARTITION BY submissionid, version) AS deliveries FROM numbered QUALIFY is_new
)
SELECT submissionid, version, submissiontitle AS title, submissionselftext AS selftext, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY submissionid ORDER BY version) AS valid_to, deliveries,
       coalesce(submission_tickers, []) AS submission_tickers
FROM runs LEFT JOIN thread_tickers ON thread = [md5(submissiontitle), md5(submissionselftext), subreddit]
