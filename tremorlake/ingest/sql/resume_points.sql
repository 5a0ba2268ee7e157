SELECT job_id, source_name, success_id AS load_id, point AS last_updated_time,
    coalesce(strftime(point, '%Y-%m-%dT%H:%M:%S'), '2026-01-01') AS start_time
FROM (
    SELECT *, if(status = 'SUCCESS', load_id, NULL) AS success_id,
        if(status = 'SUCCESS', last_updated_time, NULL) AS point
    FROM ingest_audit
)
QUALIFY row_number() OVER (PARTITION BY job_id, source_name ORDER BY success_id DESC NULLS LAST) = 1
