-- uses: raw_rows
SELECT *, list_sort(list_distinct([
    if(id IS NULL, 'id_null', NULL), if(time IS NULL, 'time_null', NULL), if(url IS NULL, 'url_null', NULL),
    if(detail IS NULL, 'detail_null', NULL), if(latitude IS NULL, 'latitude_null', NULL),
    if(longitude IS NULL, 'longitude_null', NULL), if(depth IS NULL, 'depth_null', NULL),
    if(mag IS NULL, 'mag_null', NULL), if(place IS NULL, 'place_null', NULL), if(type IS NULL, 'type_null', NULL),
    if(magtype IS NULL, 'magtype_null', NULL), if(status IS NULL, 'status_null', NULL),
    if(tsunami IS NULL, 'tsunami_null', NULL),
    if(alert NOT IN ('green', 'yellow', 'orange', 'red'), 'alert_value', NULL),
    if(status NOT IN ('automatic', 'reviewed'), 'status_value', NULL),
    if(tsunami NOT IN (0, 1), 'tsunami_value', NULL),
    if(abs(latitude) > 90, 'latitude_range', NULL), if(abs(longitude) > 180, 'longitude_range', NULL),
    if(mag < -2 OR mag > 10, 'mag_range', NULL)])) AS broken
FROM raw_rows
