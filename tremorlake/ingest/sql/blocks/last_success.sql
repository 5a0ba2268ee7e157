SELECT last_updated_time FROM ingest_audit
WHERE job_id = 'P1' AND source_name = 'EARTHQUAKES' AND status = 'SUCCESS'
ORDER BY load_id DESC LIMIT 1
