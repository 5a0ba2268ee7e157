-- Every raw and landed row with all that can be derived from it alone.
SELECT *,
    md5(coalesce(id, absent)) AS event_key,
    md5(coalesce(place, absent)) AS location_key,
    md5(coalesce(event_type, absent) || '-' || coalesce(magnitude_type_code, absent) || '-'
        || coalesce(magnitude_band, absent)) AS event_class_key,
    md5(coalesce(alert, absent) || '-' || tsunami_flag || '-' || felt_by_human_flag) AS alert_status_key
FROM (
    SELECT *,
        '_dbt_utils_surrogate_key_null_' AS absent,
        make_timestamp(time * 1000) AS event_timestamp,
        CAST(make_timestamp(time * 1000) AS DATE) AS event_date,
        CAST(make_timestamp(epoch_us(dwh_create_timestamp)) AS DATE) AS load_date,
        trim(type, ' ') AS event_type,
        trim(upper(magtype), ' ') AS magnitude_type_code,
        CASE WHEN mag >= 9 THEN 'Extreme' WHEN mag >= 8 THEN 'Great' WHEN mag >= 7 THEN 'Major'
            WHEN mag >= 6 THEN 'Strong' WHEN mag >= 5 THEN 'Moderate' END AS magnitude_band,
        list_position(['green', 'yellow', 'orange', 'red'], lower(alert)) AS alert_rank,
        CASE lower(status) WHEN 'reviewed' THEN 'Y' WHEN 'automatic' THEN 'N' END AS reviewed_by_human_flag,
        if(tsunami = 1, 'Y', 'N') AS tsunami_flag,
        if(felt > 0, 'Y', 'N') AS felt_by_human_flag,
        CASE sign(latitude) WHEN 1 THEN 'N' WHEN -1 THEN 'S' END AS lat_hemisphere,
        CASE sign(longitude) WHEN 1 THEN 'E' WHEN -1 THEN 'W' END AS lon_hemisphere,
        abs(latitude) <= 90 AND abs(longitude) <= 180 AS on_globe,
        lower(trim(string_split(place, ',')[-1], ' ')) AS ending
    FROM (SELECT *, false AS landed FROM quake_raw UNION ALL SELECT *, true FROM quake_landing)
)
LEFT JOIN (
    SELECT lower(trim(country_name, ' ')) AS ending, min(country_name) AS country FROM countries GROUP BY 1
) USING (ending)
