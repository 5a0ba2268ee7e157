-- uses: landing_insert_new, landing_point
SELECT attempt, if(attempt = 3, 'SUCCESS', 'FAILURE') AS status, 0 AS new_rows_ingested,
    if(attempt = 3, (SELECT point FROM landing_point), NULL) AS last_updated_time,
    (SELECT count(*) FROM quake_raw) + if(attempt = 1, 0, (SELECT count(*) FROM landing_insert_new)) AS main_rows
FROM range(1, 4) AS attempts(attempt)
