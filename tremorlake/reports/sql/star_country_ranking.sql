-- uses: current_events
WITH totals AS (
    SELECT country, count(*) AS events, count(*) FILTER (mag >= 6) AS strong_events, count(DISTINCT place) AS places,
        max(mag) AS max_mag, CAST(coalesce(sum(felt) FILTER (felt > 0), 0) AS BIGINT) AS felt_reports
    FROM current_events GROUP BY country
)
SELECT *,
    if(country IS NULL, NULL, 1 + (SELECT count(o.country) FROM totals o WHERE o.events > t.events)) AS activity_rank
FROM totals t
