-- uses: identified_events
-- Each located event `a` with each `b` up to 72 hours later; beyond 16 seconds only if `a` is major.
WITH located AS (SELECT id, time, mag, net, ids, latitude, longitude FROM identified_events WHERE on_globe)
SELECT a, b, b.time - a.time AS delay,
    2 * 6371 * asin(least(1, sqrt(sin(radians(b.latitude - a.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) AS km
FROM (
    SELECT a, b FROM located a JOIN located b ON b.time BETWEEN a.time AND a.time + 16000
    UNION ALL
    SELECT a, b FROM located a JOIN located b ON b.time BETWEEN a.time + 16001 AND a.time + 259200000 WHERE a.mag >= 7
)
