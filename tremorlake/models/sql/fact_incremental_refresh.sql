-- uses: landed_events, new_rows
SELECT id AS event_id, event_key, event_date AS date_key, location_key, event_timestamp, mag AS magnitude,
    NOT EXISTS (SELECT 1 FROM quake_raw r WHERE r.place IS NOT DISTINCT FROM e.place) AS new_location
FROM landed_events e
WHERE id IN (SELECT id FROM new_rows)
