SELECT table_name, make_timestamp(newest) AS newest_load, CAST(floor(age / 1000000) AS BIGINT) AS age_seconds,
    if(age <= 86400000000, 'pass', 'warn') AS status
FROM (
    SELECT *, epoch_us(TIMESTAMP '2026-12-20') - newest AS age
    FROM (
        SELECT 'quake_raw' AS table_name, epoch_us(max(dwh_create_timestamp)) AS newest FROM quake_raw
        UNION ALL SELECT 'quake_landing', epoch_us(max(dwh_create_timestamp)) FROM quake_landing
    )
)
