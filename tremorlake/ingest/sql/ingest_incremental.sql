-- uses: fetched_batch
SELECT * FROM fetched_batch b WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM quake_raw r WHERE r.id = b.id)
