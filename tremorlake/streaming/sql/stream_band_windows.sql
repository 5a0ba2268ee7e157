-- uses: raw_rows
SELECT window_start, window_start + INTERVAL 1 DAY AS window_end, magnitude_band, count(DISTINCT id) AS events,
    max(mag) AS max_mag
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOUR, event_timestamp) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM raw_rows WHERE id IS NOT NULL AND time IS NOT NULL
)
GROUP BY ALL
