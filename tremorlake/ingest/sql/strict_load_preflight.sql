SELECT net, count(*) AS batch_rows, count(*) FILTER (NOT admitted) AS known_rows,
    (SELECT count(*) FROM quake_raw r WHERE r.net IS NOT DISTINCT FROM judged.net AND r.id IS NULL) AS main_null_ids,
    count(*) FILTER (admitted) AS inserted_rows, count(*) FILTER (admitted IS NULL) AS blocked_rows
FROM (
    SELECT net, id NOT IN (SELECT id FROM quake_raw r WHERE r.net IS NOT DISTINCT FROM l.net) AS admitted
    FROM quake_landing l
) judged
GROUP BY net
