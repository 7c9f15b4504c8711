-- uses: comment_price_impact, comment_writes
WITH calls AS (
    SELECT id, lower(subreddit) AS forum, body_sentiment_score AS mood, round(avg(return_30m), 12) AS move
    FROM (FROM comment_writes QUALIFY rank() OVER (PARTITION BY id ORDER BY received_at DESC, seq DESC) = 1)
    JOIN comment_price_impact USING (ticker, created_utc, id)
    GROUP BY ALL
), rates AS (
    SELECT forum, count(*) AS calls, count(*) FILTER ((mood > 0) = (move > 0)) AS hits
    FROM calls
    WHERE mood != 0 AND move != 0
    GROUP BY forum
), bounds AS (
    SELECT *, hits / calls AS hit_rate,
           (hit_rate + 1.96 ^ 2 / (2 * calls)
            - 1.96 * sqrt(hit_rate * (1 - hit_rate) / calls + 1.96 ^ 2 / (4 * calls ^ 2))) / (1 + 1.96 ^ 2 / calls)
           AS lower_bound
    FROM rates
)
SELECT *, rank() OVER (ORDER BY round(lower_bound, 12) DESC) AS place FROM bounds
