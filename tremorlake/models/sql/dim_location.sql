-- uses: raw_rows
SELECT location_key, place AS location,
    nullif(trim(regexp_replace(
        replace(regexp_replace(regexp_extract(place, '(?s)^(.*),', 1), '^[0-9]+ km [NSEW]+ of ', ''), country, ''),
        ',[[:space:]]*$', ''), ' '), '') AS region,
    country, lat_hemisphere, lon_hemisphere,
    event_timestamp AS row_effective_date, TIMESTAMP '9999-12-31' AS row_expiry_date
FROM raw_rows
QUALIFY row_number() OVER (
    PARTITION BY place ORDER BY time DESC NULLS LAST, updated DESC NULLS LAST, id DESC NULLS LAST) = 1
