-- uses: current_events, calendar
WITH monthly AS (
    SELECT year_month, date_trunc('month', date_key) AS month, magnitude_band, count(*) AS events,
        avg(mag) AS mean_mag, max(mag) AS max_mag
    FROM current_events JOIN calendar ON date_key = event_date GROUP BY ALL
)
SELECT m.year_month, m.magnitude_band, m.events, m.mean_mag, m.max_mag,
    m.events / sum(m.events) OVER (PARTITION BY m.month) AS month_share,
    m.events - coalesce(p.events, 0) AS event_change
FROM monthly m
LEFT JOIN monthly p ON p.month = m.month - INTERVAL 1 MONTH AND p.magnitude_band IS NOT DISTINCT FROM m.magnitude_band
