-- uses: identified_events, close_in_time
SELECT id, mag, count(delay) AS aftershocks, count(*) FILTER (delay <= 86400000) AS first_day_aftershocks,
    max(follower_mag) AS max_aftershock_mag, min(delay) AS first_delay_ms
FROM identified_events
LEFT JOIN (
    SELECT a.id, b.mag AS follower_mag, delay FROM close_in_time WHERE delay > 0 AND km <= 50 AND b.mag < a.mag
) USING (id)
WHERE mag >= 7 AND on_globe AND time IS NOT NULL
GROUP BY id, mag
