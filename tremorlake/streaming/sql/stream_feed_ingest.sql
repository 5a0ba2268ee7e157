-- uses: offers
SELECT response_id, feature_index, id, time, updated, mag, place, alert, longitude, latitude, depth
FROM offers WHERE id IS NOT NULL
QUALIFY rank() OVER (PARTITION BY id ORDER BY fetched_at, response_id) = 1
