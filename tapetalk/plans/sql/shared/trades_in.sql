-- Trade records; times are UTC without a zone, and "delivery" orders records that arrive together.
SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at), [seq] AS delivery
FROM trade_records
