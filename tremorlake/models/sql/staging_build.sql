SELECT id AS event_id, time AS unix_timestamp, url AS event_url, detail AS detail_url, latitude, longitude,
    depth AS depth_in_km, mag AS magnitude, place AS location, felt, cdi, mmi, sig AS significance,
    nst AS num_stations, dmin AS dmin_deg, rms AS rms_sec, gap AS azimuthal_gap_deg, type, magtype, alert, tsunami
FROM quake_raw
