-- uses: raw_rows
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY alert, tsunami_flag, felt_by_human_flag ORDER BY time, updated NULLS FIRST, id NULLS FIRST) AS n
    FROM raw_rows WHERE time IS NOT NULL
), islands AS (
    SELECT *, n - row_number() OVER (
        PARTITION BY alert, tsunami_flag, felt_by_human_flag, reviewed_by_human_flag ORDER BY n) AS island
    FROM numbered
)
SELECT alert AS pager_alert_level, tsunami_flag, felt_by_human_flag, row_number() OVER periods AS period_no,
    reviewed_by_human_flag, count(*) AS row_count, min(event_timestamp) AS row_effective_date,
    coalesce(lead(min(event_timestamp)) OVER periods - INTERVAL 1 MILLISECOND, TIMESTAMP '9999-12-31')
        AS row_expiry_date
FROM islands
GROUP BY alert, tsunami_flag, felt_by_human_flag, reviewed_by_human_flag, island
WINDOW periods AS (PARTITION BY alert, tsunami_flag, felt_by_human_flag ORDER BY min(n))
