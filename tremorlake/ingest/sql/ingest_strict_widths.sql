-- uses: fetched_batch, last_success
WITH counted AS (
    SELECT count(*) AS batch, count(*) FILTER (too_long) AS too_long,
        count(*) FILTER (NOT too_long AND id NOT IN (SELECT id FROM quake_raw WHERE id IS NOT NULL) AND id IS NOT NULL)
            AS added,
        coalesce(make_timestamp((max(time) FILTER (NOT too_long) // 1000 + 1) * 1000000), (FROM last_success)) AS point
    FROM (
        SELECT id, time, (
            greatest(length(alert), length(net), length(magtype)) > 10 OR greatest(length(status), length(type)) > 20
            OR greatest(length(id), length(code)) > 50 OR greatest(length(url), length(detail), length(types)) > 512
            OR greatest(length(place), length(ids), length(sources), length(title)) > 256) IS TRUE AS too_long
        FROM fetched_batch)
), attempts AS (
    SELECT *, attempt = 1 AND too_long > 0 AS refused, attempt = 2 AND too_long = 0 AS nothing_left
    FROM counted, (VALUES (1), (2)) AS numbers(attempt)
)
SELECT attempt, (SELECT coalesce(max(load_id), 0) FROM ingest_audit) + attempt AS load_id,
    if(refused, 'FAILURE', 'SUCCESS') AS status, if(nothing_left, 0, batch) AS batch_rows, too_long AS too_long_rows,
    if(refused OR nothing_left, 0, added) AS new_rows_ingested, if(refused, NULL, point) AS last_updated_time,
    (SELECT count(*) FROM quake_raw) + if(refused, 0, added) AS main_rows
FROM attempts
