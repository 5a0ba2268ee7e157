WITH marked AS (
    SELECT *, count(*) FILTER (status IS DISTINCT FROM 'FAILURE') OVER job AS breaks,
        count(*) FILTER (status = 'SUCCESS') OVER (PARTITION BY job_id, source_name ORDER BY load_id DESC) AS ahead,
        point < lag(point IGNORE NULLS) OVER job AS regressed
    FROM (SELECT *, if(status = 'SUCCESS', last_updated_time, NULL) AS point FROM ingest_audit)
    WINDOW job AS (PARTITION BY job_id, source_name ORDER BY load_id)
)
SELECT job_id, source_name, count(*) AS runs, count(*) FILTER (status = 'SUCCESS') AS successes,
    count(*) FILTER (status = 'FAILURE') AS failures,
    CAST(coalesce(sum(new_rows_ingested) FILTER (status = 'SUCCESS'), 0) AS BIGINT) AS rows_ingested,
    max(streak) AS longest_failure_streak, count(*) FILTER (ahead = 0) AS runs_since_success,
    count(*) FILTER (regressed) AS regressions
FROM (
    SELECT *, count(*) FILTER (status = 'FAILURE') OVER (PARTITION BY job_id, source_name, breaks) AS streak
    FROM marked
)
GROUP BY job_id, source_name
