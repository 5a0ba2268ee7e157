-- uses: raw_rows
SELECT DISTINCT id, time, updated,
    CASE WHEN alert_rank >= 3 THEN 'alert' WHEN tsunami = 1 THEN 'tsunami' WHEN mag >= 7 THEN 'magnitude' END AS reason,
    mag, place, country,
    (SELECT min(magnitude_type_desc) FROM magnitude_types m
        WHERE trim(upper(m.magnitude_type_code), ' ') = r.magnitude_type_code) AS magnitude_type_desc
FROM raw_rows r WHERE id IS NOT NULL AND reason IS NOT NULL
