SELECT reply_id, place,
    nullif(trim(regexp_replace(replace(r, c, ''), ',[[:space:]]*$', ''), ' '), '') AS region,
    nullif(trim(c, ' '), 'None') AS country
FROM (
    SELECT *, valid ->> '$.response.region' AS r, valid ->> '$.response.country' AS c
    FROM (SELECT *, if(json_valid(reply), reply, NULL) AS valid FROM place_replies)
)
