-- uses: identified_events
SELECT magnitude_band, trim(piece, ' ') AS product, count(DISTINCT id) AS events,
    count(DISTINCT id) / max(band_events) AS band_share, count(DISTINCT net) AS networks
FROM (
    SELECT *, unnest(string_split(types, ',')) AS piece
    FROM (SELECT *, count(*) OVER (PARTITION BY magnitude_band) AS band_events FROM identified_events)
)
WHERE trim(piece, ' ') != ''
GROUP BY 1, 2
