-- uses: raw_rows
WITH sightings AS (
    SELECT *, CAST(floor(latitude) AS INT) AS cell_lat, CAST(floor(longitude) AS INT) AS cell_lon
    FROM raw_rows WHERE id IS NOT NULL AND time IS NOT NULL AND on_globe
), bursts AS (
    SELECT *, count(*) FILTER (pause > 21600000) OVER (PARTITION BY cell_lat, cell_lon ORDER BY time) AS burst
    FROM (SELECT *, time - lag(time) OVER (PARTITION BY cell_lat, cell_lon ORDER BY time) AS pause FROM sightings)
)
SELECT cell_lat, cell_lon, min(event_timestamp) AS first_event, max(event_timestamp) AS last_event,
    count(DISTINCT id) AS events, max(mag) AS max_mag
FROM bursts GROUP BY cell_lat, cell_lon, burst HAVING count(DISTINCT id) >= 3
