WITH cells AS (
    SELECT column_name, value, length(value) AS width FROM quake_raw
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        id, place, url, detail, alert, status, net, code, ids, sources, types, magtype, type, title))
    UNION ALL
    SELECT column_name, CAST(if(value = 0, 0, value) AS TEXT), NULL FROM quake_raw
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        mag, time, updated, tz, felt, cdi, mmi, tsunami, sig, nst, dmin, rms, gap, longitude, latitude, depth))
)
SELECT column_name, coalesce(max(n) FILTER (value IS NULL), 0) AS null_rows, count(value) AS distinct_values,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_value_rows, max(width) AS max_length
FROM (DESCRIBE SELECT * EXCLUDE (dwh_create_timestamp) FROM quake_raw)
LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (column_name)
GROUP BY column_name
