-- uses: raw_rows, new_rows
SELECT load_date, count(*) AS stored_rows, count(DISTINCT id) AS distinct_ids, count(*) AS monitored_rows,
    count(*) FILTER ((
        id IS NOT NULL AND time IS NOT NULL AND url IS NOT NULL AND detail IS NOT NULL AND depth IS NOT NULL
        AND place IS NOT NULL AND type IS NOT NULL AND magtype IS NOT NULL
        AND coalesce(alert, 'green') IN ('green', 'yellow', 'orange', 'red') AND status IN ('automatic', 'reviewed')
        AND tsunami IN (0, 1) AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND mag BETWEEN 5 AND 10
    ) IS NOT TRUE) AS failing_rows
FROM (FROM raw_rows UNION ALL FROM new_rows)
GROUP BY load_date
