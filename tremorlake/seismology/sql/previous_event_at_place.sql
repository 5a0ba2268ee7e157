-- uses: landed_events
SELECT l.id, l.place, l.time, r.id AS previous_id, r.mag AS previous_mag, l.time - r.time AS quiet_ms
FROM landed_events l LEFT JOIN quake_raw r ON r.place = l.place AND r.id != l.id AND r.time <= l.time
WHERE l.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY r.time DESC, r.updated DESC NULLS LAST, r.id DESC) = 1
