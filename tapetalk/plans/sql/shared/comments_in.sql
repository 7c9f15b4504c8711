-- Comment records; times are UTC without a zone, and "delivery" orders records that arrive together.
SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at,
                  make_timestamp(created_utc * 1000000::BIGINT) AS created_utc),
       [seq] AS delivery
FROM comment_records
