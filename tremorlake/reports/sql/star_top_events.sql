-- uses: identified_events
SELECT country, year(event_date) AS year,
    row_number() OVER (PARTITION BY country, year(event_date) ORDER BY mag DESC, time, id) AS event_rank,
    id AS event_id, mag AS magnitude, place AS location, event_timestamp
FROM identified_events WHERE mag BETWEEN -2 AND 10 AND year(event_date) BETWEEN 2015 AND 2035
QUALIFY event_rank <= 3
