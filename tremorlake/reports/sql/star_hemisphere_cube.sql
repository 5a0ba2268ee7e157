-- uses: star_event_wide
SELECT coalesce(lat, 'all') AS lat_hemisphere, coalesce(lon, 'all') AS lon_hemisphere,
    coalesce(band, 'all') AS magnitude_band, count(*) AS events, avg(magnitude) AS mean_mag,
    max(depth_in_km) AS max_depth_km
FROM (
    SELECT coalesce(lat_hemisphere, 'unknown') AS lat, coalesce(lon_hemisphere, 'unknown') AS lon,
        coalesce(magnitude_band, 'unknown') AS band, magnitude, depth_in_km
    FROM star_event_wide
)
GROUP BY CUBE (lat, lon, band) HAVING count(*) > 0
