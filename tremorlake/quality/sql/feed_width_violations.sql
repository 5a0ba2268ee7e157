-- uses: feed_flatten
SELECT response_id, feature_index, column_name, feature_id AS id, length(value) AS value_length,
    CASE WHEN column_name IN ('alert', 'net', 'magtype') THEN 10 WHEN column_name IN ('status', 'type') THEN 20
        WHEN column_name IN ('id', 'code') THEN 50 WHEN column_name IN ('url', 'detail', 'types') THEN 512
        ELSE 256 END AS max_length
FROM (SELECT *, id AS feature_id FROM feed_flatten)
UNPIVOT (value FOR column_name IN (
    id, place, url, detail, alert, status, net, code, ids, sources, types, magtype, type, title))
WHERE value_length > max_length
