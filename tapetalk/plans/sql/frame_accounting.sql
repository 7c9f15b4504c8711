WITH frames AS (
    SELECT seq, make_timestamp(epoch_us(received_at))::DATE AS day,
           if(json_valid(payload) AND regexp_matches(payload, '^\s*[{]'), payload, NULL) AS j
    FROM trade_feed
), judged AS (
    SELECT *, CASE WHEN j IS NULL THEN 'unreadable_frame'
                   WHEN (j -> 'type')::VARCHAR IS DISTINCT FROM '"trade"' THEN 'other_type'
                   WHEN json_type(j, 'data') IS DISTINCT FROM 'ARRAY' THEN 'no_trade_list'
                   WHEN json_array_length(j, 'data') = 0 THEN 'no_trades' END AS fault
    FROM frames
), outcomes AS (
    SELECT day, seq, fault AS outcome, false AS is_element FROM judged WHERE fault IS NOT NULL
    UNION ALL
    SELECT day, seq,
           CASE WHEN json_type(e, 's') = 'VARCHAR'
                 AND json_type(e, 't') IN ('BIGINT', 'UBIGINT') AND try_cast(e ->> 't' AS BIGINT) IS NOT NULL
                 AND json_type(e, 'p') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                 AND json_type(e, 'v') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                 AND coalesce(json_type(e, 'c'), 'NULL') IN ('NULL', 'ARRAY')
                 AND ['VARCHAR', 'NULL'] @> json_type(e, '$.c[*]')
                THEN if((e ->> 's') IN (SELECT ticker FROM tickers), 'published', 'unsubscribed')
                ELSE 'invalid_trade' END,
           true
    FROM (SELECT day, seq, unnest(json_extract(j, '$.data[*]')) AS e FROM judged WHERE fault IS NULL)
)
SELECT day, outcome, count(DISTINCT seq) AS frames, count(*) FILTER (is_element) AS elements FROM outcomes GROUP BY ALL
