-- uses: calendar, dim_event_classification, dim_location, dim_alert_status, fact_seismic_event
SELECT 'dim_date_view' AS view_name,
    'date_key,day_name,day_of_month,day_of_week_iso,is_weekend,iso_week,month_name,month_number,quarter,year,'
        || 'year_month' AS column_names,
    count(*) AS row_count, count(DISTINCT date_key) AS distinct_keys, 0 AS incomplete_rows
FROM calendar
UNION ALL
SELECT 'dim_event_classification_view',
    'event_class_key,event_type,magnitude_band,magnitude_type_code,magnitude_type_desc',
    count(*), count(DISTINCT event_class_key),
    count(*) - count(event_type || magnitude_band || magnitude_type_code || magnitude_type_desc)
FROM dim_event_classification
UNION ALL
SELECT 'dim_location_view', 'country,lat_hemisphere,location,location_key,lon_hemisphere,region',
    count(*), count(DISTINCT location_key),
    count(*) - count(country || lat_hemisphere || location || lon_hemisphere || region)
FROM dim_location
UNION ALL
SELECT 'dim_alert_status_view',
    'alert_status_key,felt_by_human_flag,pager_alert_level,pager_alert_rank,reviewed_by_human_flag,tsunami_flag',
    count(*), count(DISTINCT alert_status_key), count(*) - count(pager_alert_rank || reviewed_by_human_flag)
FROM dim_alert_status
UNION ALL
SELECT 'fact_seismic_event_view',
    'alert_status_key,azimuthal_gap_deg,cdi_max,date_key,depth_in_km,detail_url,direction_from_place,'
        || 'distance_from_place_km,dmin_deg,event_class_key,event_id,event_key,event_timestamp,event_url,'
        || 'felt_count,latitude,location_key,longitude,magnitude,mmi_max,num_stations,rms_sec,significance',
    count(*), count(DISTINCT event_key),
    count(*) - (SELECT count(*) FROM fact_seismic_event WHERE COLUMNS(*) IS NOT NULL)
FROM fact_seismic_event
