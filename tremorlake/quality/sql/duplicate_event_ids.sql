SELECT id, count(*) AS row_count, count(DISTINCT [time, updated]) AS versions, min(updated) AS first_updated,
    max(updated) AS last_updated, min(mag) AS min_mag, max(mag) AS max_mag
FROM quake_raw WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
