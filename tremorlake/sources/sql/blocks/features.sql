-- uses: documents
SELECT response_id, fetched_at, unnest(list) AS feature, unnest(range(len(list))) AS feature_index
FROM (SELECT *, json_extract(document, '$.features[*]') AS list FROM documents WHERE usable)
