-- uses: hourly_ticker_facts
SELECT a.ticker, date_diff('hour', a.hour, b.hour)::INT AS lag_hours, count(*) AS pairs,
       if(count(*) >= 3 AND max(a.mean_sentiment) - min(a.mean_sentiment) >= 1e-9
              AND max(b.hour_return) - min(b.hour_return) >= 1e-9,
          corr(a.mean_sentiment, b.hour_return), NULL) AS correlation
FROM hourly_ticker_facts a JOIN hourly_ticker_facts b ON a.ticker = b.ticker
WHERE lag_hours BETWEEN -3 AND 3 AND a.mean_sentiment IS NOT NULL AND b.hour_return IS NOT NULL
GROUP BY a.ticker, lag_hours
