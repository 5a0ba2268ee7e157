-- uses: raw_rows
SELECT column_name, bad_value, count(*) AS row_count, min(load_date) AS first_load_date,
    max(load_date) AS last_load_date, list_contains(accepted, lower(trim(bad_value, ' '))) AS fixable
FROM (
    SELECT 'alert' AS column_name, alert AS bad_value, ['green', 'yellow', 'orange', 'red'] AS accepted, load_date
    FROM raw_rows
    UNION ALL SELECT 'status', status, ['automatic', 'reviewed'], load_date FROM raw_rows
    UNION ALL SELECT 'tsunami', CAST(tsunami AS TEXT), ['0', '1'], load_date FROM raw_rows
)
WHERE NOT list_contains(accepted, bad_value)
GROUP BY ALL
