SELECT place, row_count, CAST(words[1] AS DOUBLE) AS distance_km, words[3] AS direction,
    22.5::DOUBLE * (list_position(
        string_split('N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW', ' '), words[3]) - 1) AS bearing_deg,
    if(words IS NULL, NULL, nullif(trim(split_part(substr(place, strpos(place, ' of') + 3), ',', 1), ' '), ''))
        AS anchor
FROM (
    SELECT place, count(*) AS row_count,
        if(regexp_matches(place, '^[0-9]+ km [NSEW]+ of'), string_split(place, ' '), NULL) AS words
    FROM quake_raw WHERE place IS NOT NULL GROUP BY place
)
