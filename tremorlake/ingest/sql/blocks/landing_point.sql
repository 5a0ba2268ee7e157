SELECT count(*) AS batch_rows,
    make_timestamp(CAST(floor(nullif(max(time), 0) / 1000) + 1 AS BIGINT) * 1000000) AS point
FROM quake_landing
