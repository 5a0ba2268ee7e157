-- uses: judged_rows
SELECT load_date, count(*) AS row_count, count(*) FILTER (contains(reasons, '_null')) AS null_rows,
    count(*) FILTER (contains(reasons, '_value')) AS value_rows,
    count(*) FILTER (contains(reasons, '_range')) AS range_rows,
    count(*) FILTER (mag < 5) AS small_rows, count(*) FILTER (len(broken) > 0 OR mag < 5) AS failing_rows
FROM (SELECT *, array_to_string(broken, ',') AS reasons FROM judged_rows)
GROUP BY load_date
