-- uses: landing_insert_new, landing_point, last_success
SELECT (SELECT coalesce(max(load_id), 0) + 1 FROM ingest_audit) AS load_id,
    'P1' AS job_id, 'EARTHQUAKES' AS source_name,
    if(batch_rows = 0, (FROM last_success), point) AS last_updated_time,
    added AS new_rows_ingested, 'SUCCESS' AS status, CAST(NULL AS TEXT) AS error_message,
    if(batch_rows = 0, 'SUCCESS: No new records to ingest.', 'SUCCESS: ' || added || ' rows ingested.') AS message
FROM (SELECT *, (SELECT count(*) FROM landing_insert_new) AS added FROM landing_point)
