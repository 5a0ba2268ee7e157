-- uses: current_events
SELECT event_key, id AS event_id, event_date AS date_key, location_key, event_class_key, alert_status_key,
    event_timestamp, url AS event_url, detail AS detail_url, latitude, longitude, depth AS depth_in_km,
    mag AS magnitude,
    if(regexp_matches(place, '^[0-9]+ km [NSEW]+ of'), split_part(place, ' ', 3), NULL) AS direction_from_place,
    if(regexp_matches(place, '^[0-9]+ km'), split_part(place, ' ', 1) || ' km', NULL) AS distance_from_place_km,
    felt AS felt_count, cdi AS cdi_max, mmi AS mmi_max, sig AS significance, nst AS num_stations,
    dmin AS dmin_deg, rms AS rms_sec, gap AS azimuthal_gap_deg,
    event_timestamp AS row_effective_date, TIMESTAMP '9999-12-31' AS row_expiry_date
FROM current_events
