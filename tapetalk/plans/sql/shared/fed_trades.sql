-- The valid trades of listed symbols in the market feed.
WITH frames AS (
    SELECT seq, make_timestamp(epoch_us(received_at)) AS received_at,
           try(if((payload -> 'type')::VARCHAR = '"trade"', json_extract(payload, '$.data[*]'), NULL)) AS elements
    FROM trade_feed
), items AS (
    SELECT seq, received_at, unnest(elements) AS e, (generate_subscripts(elements, 1) - 1)::INT AS item FROM frames
)
SELECT seq, item, received_at, [seq, item] AS delivery,
       unnest(from_json(e, '{"c": ["VARCHAR"], "p": "DOUBLE", "s": "VARCHAR", "t": "BIGINT", "v": "DOUBLE"}'))
FROM items
WHERE json_type(e, 's') = 'VARCHAR' AND (e ->> 's') IN (SELECT ticker FROM tickers)
  AND json_type(e, 't') IN ('BIGINT', 'UBIGINT') AND try_cast(e ->> 't' AS BIGINT) IS NOT NULL
  AND json_type(e, 'p') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND json_type(e, 'v') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
  AND coalesce(json_type(e, 'c'), 'NULL') IN ('NULL', 'ARRAY') AND ['VARCHAR', 'NULL'] @> json_type(e, '$.c[*]')
