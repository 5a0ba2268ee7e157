-- uses: features
SELECT response_id, feature_index, feature ->> 'id' AS id,
    unnest(json_transform(feature -> 'properties', '{
        "mag": "DOUBLE", "place": "TEXT", "time": "BIGINT", "updated": "BIGINT", "tz": "INT", "url": "TEXT",
        "detail": "TEXT", "felt": "INT", "cdi": "DOUBLE", "mmi": "DOUBLE", "alert": "TEXT", "status": "TEXT",
        "tsunami": "INT", "sig": "INT", "net": "TEXT", "code": "TEXT", "ids": "TEXT", "sources": "TEXT",
        "types": "TEXT", "nst": "INT", "dmin": "DOUBLE", "rms": "DOUBLE", "gap": "DOUBLE"}')),
    feature ->> '$.properties.magType' AS magtype,
    feature ->> '$.properties.type' AS type,
    feature ->> '$.properties.title' AS title,
    CAST(feature ->> '$.geometry.coordinates[0]' AS DOUBLE) AS longitude,
    CAST(feature ->> '$.geometry.coordinates[1]' AS DOUBLE) AS latitude,
    CAST(feature ->> '$.geometry.coordinates[2]' AS DOUBLE) AS depth
FROM features
