-- uses: identified_events
SELECT CAST(if(latitude = 90, 89, floor(latitude)) AS INT) AS cell_lat,
    CAST(if(longitude = 180, -180, floor(longitude)) AS INT) AS cell_lon,
    count(*) AS events, count(*) FILTER (depth >= 300) AS deep_events, sum(10 ^ (1.5 * mag + 4.8)) AS energy_joules,
    max(mag) AS max_mag, first(id ORDER BY mag DESC, id) AS strongest_id
FROM identified_events WHERE on_globe AND mag BETWEEN -2 AND 10
GROUP BY 1, 2
