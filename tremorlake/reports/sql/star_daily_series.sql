-- uses: current_events, calendar
SELECT date_key, is_weekend, count(event_date) AS events, max(mag) AS max_mag,
    CAST(sum(count(event_date)) OVER (ORDER BY date_key ROWS 6 PRECEDING) AS BIGINT) AS events_7d,
    CAST(sum(count(event_date)) OVER (PARTITION BY year(date_key) ORDER BY date_key) AS BIGINT) AS events_ytd
FROM calendar LEFT JOIN current_events ON event_date = date_key
GROUP BY date_key, is_weekend
