-- uses: raw_rows
SELECT DISTINCT id, time, updated, event_timestamp, mag, place, alert, status FROM raw_rows WHERE id IS NOT NULL
