-- uses: identified_events
WITH daily AS (
    SELECT country, event_date, count(*) AS events, max(mag) AS max_mag
    FROM identified_events WHERE country IS NOT NULL AND time IS NOT NULL GROUP BY ALL
)
SELECT d.country, d.event_date, d.events, CAST(coalesce(sum(e.events), 0) AS BIGINT) AS events_before, d.max_mag
FROM daily d LEFT JOIN daily e ON e.country = d.country AND d.event_date - e.event_date BETWEEN 1 AND 30
GROUP BY ALL
HAVING d.events >= 5 AND 15 * d.events > events_before
