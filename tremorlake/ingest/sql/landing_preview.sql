SELECT row_number() OVER (ORDER BY time DESC NULLS LAST, updated DESC NULLS LAST, id DESC NULLS LAST) AS row_no,
    count(*) OVER () AS total_rows, id, place, mag AS magnitude, make_timestamp(time * 1000) AS event_time,
    make_timestamp(updated * 1000) AS updated_time, tsunami, type, longitude, latitude, depth AS depth_km
FROM quake_landing
QUALIFY row_no <= 5
