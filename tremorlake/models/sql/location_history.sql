-- uses: raw_rows
SELECT place AS location, row_number() OVER versions AS version_no, id AS event_id, latitude, longitude,
    event_timestamp AS row_effective_date,
    coalesce(lead(event_timestamp) OVER versions - INTERVAL 1 MILLISECOND, TIMESTAMP '9999-12-31') AS row_expiry_date
FROM raw_rows
WINDOW versions AS (PARTITION BY place ORDER BY time NULLS LAST, updated NULLS FIRST, id NULLS FIRST)
