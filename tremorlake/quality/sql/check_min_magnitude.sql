-- uses: current_events
SELECT id AS event_id, mag AS magnitude, place AS location, event_timestamp,
    EXISTS (SELECT 1 FROM quake_raw r WHERE r.id IS NOT DISTINCT FROM e.id AND r.mag >= 5) AS ever_qualified
FROM current_events e WHERE mag < 5
