-- uses: live_comments
SELECT ticker, count(*) AS cnt, (rank() OVER (ORDER BY cnt DESC))::INT AS place, if(cnt >= 80, 'dark-blue', 'green') AS band
FROM live_comments
GROUP BY ticker
