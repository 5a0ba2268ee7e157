-- uses: raw_rows
SELECT load_date, coalesce(good, 0) AS successful_runs, coalesce(runs - good, 0) AS other_runs,
    coalesce(logged, 0) AS logged_rows, coalesce(held, 0) AS stored_rows,
    coalesce(held, 0) - coalesce(logged, 0) AS difference
FROM (
    SELECT CAST(last_query_time AS DATE) AS load_date, count(*) AS runs, count(*) FILTER (status = 'SUCCESS') AS good,
        CAST(sum(new_rows_ingested) FILTER (status = 'SUCCESS') AS BIGINT) AS logged
    FROM ingest_audit WHERE job_id = 'P1' AND source_name = 'EARTHQUAKES' GROUP BY 1
)
FULL JOIN (SELECT load_date, count(*) AS held FROM raw_rows GROUP BY 1) USING (load_date)
