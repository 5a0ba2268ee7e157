-- uses: raw_rows
SELECT load_date, count(*) AS row_count, list(delay ORDER BY delay)[(count(*) + 1) // 2] AS p50_ms,
    list(delay ORDER BY delay)[(19 * count(*) + 19) // 20] AS p95_ms, max(delay) AS max_ms,
    count(*) FILTER (delay > 86400000) AS over_one_day
FROM (
    SELECT DISTINCT id, time, updated, load_date, epoch_us(dwh_create_timestamp) // 1000 - time AS delay
    FROM raw_rows WHERE time IS NOT NULL
)
GROUP BY load_date
