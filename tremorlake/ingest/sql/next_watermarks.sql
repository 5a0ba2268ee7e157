SELECT net, batch_rows, max_time, make_timestamp(point * 1000) AS next_watermark, point - max_time - 1 AS skipped_ms
FROM (
    SELECT net, count(*) AS batch_rows, max(time) AS max_time,
        CAST(floor(nullif(max(time), 0) / 1000) + 1 AS BIGINT) * 1000 AS point
    FROM quake_landing GROUP BY net
)
