-- uses: documents, features
SELECT response_id,
    CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status >= 400 THEN 'http_error'
        WHEN NOT usable THEN 'bad_body' WHEN listed IS NULL THEN 'empty' ELSE 'ok' END AS verdict,
    if(usable, coalesce(listed, 0), NULL) AS feature_count,
    if(usable, coalesce(listed - complete, 0), NULL) AS unloadable_count
FROM documents
LEFT JOIN (
    SELECT response_id, count(*) AS listed,
        count((feature ->> 'id') || (feature ->> '$.properties.mag') || (feature ->> '$.properties.time')) AS complete
    FROM features GROUP BY response_id
) USING (response_id)
