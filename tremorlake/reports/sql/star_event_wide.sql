-- uses: current_events, calendar, dim_event_classification, dim_location, dim_alert_status
SELECT e.id AS event_id, e.event_timestamp, e.mag AS magnitude, e.depth AS depth_in_km,
    d.year_month, d.day_name, d.is_weekend, l.location, l.region, l.country, l.lat_hemisphere, l.lon_hemisphere,
    c.event_type, c.magnitude_type_desc, c.magnitude_band,
    a.pager_alert_level, a.pager_alert_rank, a.reviewed_by_human_flag, a.tsunami_flag
FROM current_events e
LEFT JOIN calendar d ON d.date_key = e.event_date
JOIN dim_location l ON l.location IS NOT DISTINCT FROM e.place
JOIN dim_event_classification c ON c.event_class_key = e.event_class_key
    AND c.event_type IS NOT DISTINCT FROM e.event_type
JOIN dim_alert_status a ON a.alert_status_key = e.alert_status_key
    AND a.pager_alert_level IS NOT DISTINCT FROM e.alert
