-- uses: broker_log=last_day_of_log, process_topics
SELECT store, ticker, count(*) AS stored_rows, min(event_time) AS first_event, max(event_time) AS last_event,
       min(written_at) AS first_write
FROM process_topics
GROUP BY store, ticker
