-- uses: raw_rows, new_rows
SELECT event_date, count(*) FILTER (NOT landed) AS rows_before, count(*) FILTER (landed) AS rows_added,
    count(*) AS rows_after, max(mag) AS max_mag, bool_or(landed) AS touched
FROM (SELECT * FROM raw_rows UNION ALL SELECT * FROM new_rows)
GROUP BY event_date
