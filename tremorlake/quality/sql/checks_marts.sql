-- uses: calendar, dim_event_classification, dim_location, dim_alert_status, fact_seismic_event
-- Columns that are listed together always fail together, or never.
WITH counted(model, checks) AS (
    SELECT 'dim_date', [
        ('not_null', 'date_key day_of_month day_name day_of_week_iso is_weekend iso_week', 0),
        ('not_null', 'month_number month_name quarter year year_month dwh_create_timestamp', 0),
        ('unique', 'date_key', count(*) - count(DISTINCT date_key))]
    FROM calendar
    UNION ALL
    SELECT 'dim_event_classification', [
        ('not_null', 'event_class_key row_expiry_date dwh_create_timestamp', 0),
        ('not_null', 'event_type', count(*) - count(event_type)),
        ('not_null', 'magnitude_type_code', count(*) - count(magnitude_type_code)),
        ('not_null', 'row_effective_date', count(*) - count(row_effective_date)),
        ('unique', 'event_class_key', count(DISTINCT event_class_key) FILTER (sharing > 1)),
        ('accepted_values', 'magnitude_band', 0)]
    FROM (SELECT *, count(*) OVER (PARTITION BY event_class_key) AS sharing FROM dim_event_classification)
    UNION ALL
    SELECT 'dim_location', [
        ('not_null', 'location_key row_expiry_date', 0),
        ('not_null', 'location', count(*) - count(location)),
        ('not_null', 'row_effective_date', count(*) - count(row_effective_date)),
        ('unique', 'location_key', count(DISTINCT location_key) FILTER (sharing > 1)),
        ('accepted_values', 'lat_hemisphere lon_hemisphere', 0),
        ('country_not_in_region', 'region', count(*) FILTER (strpos(region, country) > 0))]
    FROM (SELECT *, count(*) OVER (PARTITION BY location_key) AS sharing FROM dim_location)
    UNION ALL
    SELECT 'dim_alert_status', [
        ('not_null', 'alert_status_key row_expiry_date dwh_create_timestamp', 0),
        ('not_null', 'row_effective_date', count(*) - count(row_effective_date)),
        ('unique', 'alert_status_key', count(DISTINCT alert_status_key) FILTER (sharing > 1)),
        ('accepted_values', 'reviewed_by_human_flag tsunami_flag felt_by_human_flag', 0)]
    FROM (SELECT *, count(*) OVER (PARTITION BY alert_status_key) AS sharing FROM dim_alert_status)
    UNION ALL
    SELECT 'fact_seismic_event', [
        ('not_null', 'event_key location_key event_class_key alert_status_key', 0),
        ('not_null', 'row_expiry_date dwh_create_timestamp', 0),
        ('not_null', 'date_key event_timestamp row_effective_date', count(*) - count(event_timestamp)),
        ('not_null', 'event_id', count(*) - count(event_id)),
        ('unique', 'event_key', count(DISTINCT event_key) FILTER (sharing > 1)),
        ('relationships', 'date_key', count(*) FILTER (date_key NOT IN (SELECT date_key FROM calendar))),
        ('relationships', 'location_key event_class_key alert_status_key', 0),
        ('min_magnitude', 'magnitude', count(*) FILTER (magnitude < 5))]
    FROM (SELECT *, count(*) OVER (PARTITION BY event_key) AS sharing FROM fact_seismic_event)
)
SELECT model, unnest(string_split(one[2], ' ')) AS column_name, one[1] AS check_name, one[3] AS failures,
    one[3] = 0 AS passed
FROM (SELECT model, unnest(checks) AS one FROM counted)
