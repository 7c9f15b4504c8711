-- The valid trades of the JSON log.
-- uses: checked_messages
SELECT received_at, delivery,
       unnest(from_json(j, '{"c": ["VARCHAR"], "p": "DOUBLE", "s": "VARCHAR", "t": "BIGINT", "v": "DOUBLE"}'))
FROM checked_messages
WHERE topic = 'stockprices' AND reason IS NULL
