SELECT *, coalesce(http_status < 400 AND json_type(document) = 'OBJECT', false) AS usable
FROM (SELECT *, if(json_valid(body), body, NULL) AS document FROM feed_responses)
