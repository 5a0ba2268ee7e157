-- uses: judged_rows, domain_violations, duplicate_event_ids
WITH declared AS (
    SELECT model, check_name, unnest(string_split(names, ' ')) AS name
    FROM (VALUES
        ('event_classification', 'not_null', 'type magtype mag time'),
        ('location', 'not_null', 'place latitude longitude time'),
        ('alert_status', 'not_null', 'status tsunami time'),
        ('alert_status', 'accepted_values', 'alert status tsunami'),
        ('seismic_event', 'not_null', 'event_id=id unix_timestamp=time event_url=url detail_url=detail latitude'),
        ('seismic_event', 'not_null', 'longitude depth_in_km=depth magnitude=mag location=place type magtype tsunami'),
        ('seismic_event', 'unique', 'event_id=id'),
        ('seismic_event', 'accepted_values', 'alert tsunami'),
        ('seismic_event', 'accepted_range', 'latitude longitude magnitude=mag')
    ) AS listed(model, check_name, names)
), offences AS (
    SELECT split_part(rule, '_', 1) AS source, if(rule LIKE '%null', 'not_null', 'accepted_range') AS check_name
    FROM (SELECT unnest(broken) AS rule FROM judged_rows) WHERE rule NOT LIKE '%value'
    UNION ALL SELECT column_name, 'accepted_values' FROM domain_violations
    UNION ALL SELECT 'id', 'unique' FROM duplicate_event_ids
)
SELECT model, split_part(name, '=', 1) AS column_name, d.check_name, count(source) AS failures,
    count(source) = 0 AS passed
FROM declared d LEFT JOIN offences o ON o.check_name = d.check_name AND source = split_part(name, '=', -1)
GROUP BY ALL
