-- uses: raw_rows, new_rows
SELECT place AS location,
    CASE WHEN bool_and(landed) OVER same THEN 'inserted' WHEN landed THEN 'updated' ELSE 'unchanged' END AS action,
    country, lat_hemisphere, lon_hemisphere, event_timestamp AS row_effective_date
FROM (SELECT * FROM raw_rows UNION ALL SELECT * FROM new_rows)
WINDOW same AS (PARTITION BY place)
QUALIFY bool_or(landed) OVER same AND row_number() OVER (
    PARTITION BY place ORDER BY time DESC NULLS LAST, updated DESC NULLS LAST, id DESC NULLS LAST) = 1
