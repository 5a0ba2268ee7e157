-- uses: raw_rows, new_rows
SELECT unnest(['dim_date', 'dim_event_classification', 'dim_location', 'dim_alert_status', 'fact_seismic_event'])
        AS mart,
    unnest([
        7670, count(DISTINCT (event_type, magnitude_type_code, magnitude_band)), count(DISTINCT [place]),
        count(DISTINCT (alert, tsunami_flag, felt_by_human_flag)), count(DISTINCT [id])]) AS row_count
FROM (SELECT * FROM raw_rows UNION ALL SELECT * FROM new_rows)
