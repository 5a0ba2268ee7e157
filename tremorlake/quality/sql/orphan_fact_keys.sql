-- uses: landed_events, raw_rows, calendar
SELECT key_column, key_value, count(*) AS fact_rows, min(id) AS first_event_id
FROM (
    SELECT 'date_key' AS key_column, CAST(event_date AS TEXT) AS key_value, id FROM landed_events
    WHERE event_date NOT IN (SELECT date_key FROM calendar)
    UNION ALL SELECT 'location_key', location_key, id FROM landed_events ANTI JOIN raw_rows USING (location_key)
    UNION ALL
    SELECT 'event_class_key', event_class_key, id FROM landed_events ANTI JOIN raw_rows USING (event_class_key)
    UNION ALL
    SELECT 'alert_status_key', alert_status_key, id FROM landed_events ANTI JOIN raw_rows USING (alert_status_key)
)
GROUP BY ALL
