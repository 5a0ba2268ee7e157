SELECT * EXCLUDE (dwh_create_timestamp) FROM quake_landing l
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM quake_raw r WHERE r.id = l.id)
