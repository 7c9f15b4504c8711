-- The messages of the log's last 24 hours.
SELECT * FROM main.broker_log
QUALIFY epoch_us(received_at) > max(epoch_us(received_at)) OVER () - 86400000000
