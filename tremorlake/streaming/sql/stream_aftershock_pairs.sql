-- uses: raw_rows
SELECT a.id AS major_id, b.id AS follower_id, min(b.time - a.time) AS delay_ms
FROM raw_rows a JOIN raw_rows b ON b.time > a.time AND b.time <= a.time + 3600000
WHERE a.mag >= 7 AND a.on_globe AND b.on_globe AND a.id != b.id
    AND 2 * 6371 * asin(least(1, sqrt(sin(radians(b.latitude - a.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) <= 50
GROUP BY ALL
