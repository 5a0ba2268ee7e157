-- uses: fact_seismic_event
SELECT event_id, event_key, date_key, location_key, event_timestamp, magnitude, depth_in_km, felt_count,
    latitude, longitude
FROM fact_seismic_event
