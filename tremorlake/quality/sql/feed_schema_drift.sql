-- uses: features
WITH seen AS (
    SELECT fetched_at, unnest(map_keys(properties)) AS property, unnest(map_values(properties)) AS value
    FROM (SELECT fetched_at, CAST(feature -> 'properties' AS MAP(TEXT, TEXT)) AS properties FROM features)
), listed AS (
    SELECT true AS expected, unnest(string_split('mag place time updated tz url detail felt cdi mmi alert status '
        || 'tsunami sig net code ids sources types nst dmin rms gap magType type title', ' ')) AS property
)
SELECT property, count(expected) > 0 AS expected, count(value) AS with_value,
    count(fetched_at) - count(value) AS with_null, (SELECT count(*) FROM features) - count(fetched_at) AS absent,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM seen FULL JOIN listed USING (property)
GROUP BY property
