-- uses: raw_rows
SELECT event_class_key, event_type, magnitude_type_code,
    (SELECT min(magnitude_type_desc) FROM magnitude_types m
        WHERE trim(upper(m.magnitude_type_code), ' ') = r.magnitude_type_code) AS magnitude_type_desc,
    magnitude_band, max(event_timestamp) AS row_effective_date, TIMESTAMP '9999-12-31' AS row_expiry_date
FROM raw_rows r
GROUP BY event_class_key, event_type, magnitude_type_code, magnitude_band
