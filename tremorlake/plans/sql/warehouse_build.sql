-- uses: fetched_batch, ingest_incremental
WITH main AS (
    SELECT * FROM quake_raw UNION ALL BY NAME SELECT * FROM ingest_incremental
), marts(name, size) AS (
    SELECT 'dim_date', 7670
    UNION ALL SELECT 'dim_location', count(DISTINCT [place]) FROM main
    UNION ALL SELECT 'fact_seismic_event', count(DISTINCT [id]) FROM main
    UNION ALL SELECT 'dim_alert_status', count(DISTINCT (alert, if(tsunami = 1, 1, 0), if(felt > 0, 1, 0))) FROM main
    UNION ALL
    SELECT 'dim_event_classification',
        count(DISTINCT (trim(type, ' '), trim(upper(magtype), ' '), if(mag >= 5, least(floor(mag), 9), 0)))
    FROM main
)
SELECT 'raw' AS layer, 'landing' AS object_name,
    coalesce(nullif(count(*), 0), (SELECT count(*) FROM quake_landing)) AS row_count
FROM fetched_batch
UNION ALL SELECT 'raw', 'main', count(*) FROM main
UNION ALL SELECT 'admin', 'audit', count(*) + 1 FROM ingest_audit
UNION ALL SELECT 'staging', 'magnitude_types', count(*) FROM magnitude_types
UNION ALL
SELECT 'staging', unnest(['event_classification', 'location', 'alert_status', 'seismic_event']), count(*) FROM main
UNION ALL SELECT 'marts', name, size FROM marts
UNION ALL SELECT 'presentation', name || '_view', size FROM marts
