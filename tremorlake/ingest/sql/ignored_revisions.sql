-- uses: described_rows
WITH latest AS (
    SELECT * FROM described_rows
    QUALIFY row_number() OVER (PARTITION BY id, landed ORDER BY updated DESC NULLS LAST, time DESC NULLS LAST) = 1
)
SELECT id, s.updated AS stored_updated, l.updated AS landed_updated, s.mag AS stored_mag, l.mag AS landed_mag,
    s.alert AS stored_alert, l.alert AS landed_alert,
    concat_ws(',',
        if(s.alert IS DISTINCT FROM l.alert, 'alert', NULL),
        if(s.depth IS DISTINCT FROM l.depth, 'depth', NULL),
        if(s.felt IS DISTINCT FROM l.felt, 'felt', NULL),
        if(s.latitude IS DISTINCT FROM l.latitude, 'latitude', NULL),
        if(s.longitude IS DISTINCT FROM l.longitude, 'longitude', NULL),
        if(s.mag IS DISTINCT FROM l.mag, 'mag', NULL),
        if(s.magtype IS DISTINCT FROM l.magtype, 'magtype', NULL),
        if(s.mmi IS DISTINCT FROM l.mmi, 'mmi', NULL),
        if(s.place IS DISTINCT FROM l.place, 'place', NULL),
        if(s.status IS DISTINCT FROM l.status, 'status', NULL),
        if(s.time IS DISTINCT FROM l.time, 'time', NULL),
        if(s.tsunami IS DISTINCT FROM l.tsunami, 'tsunami', NULL)) AS changed_columns
FROM latest s JOIN latest l USING (id)
WHERE l.landed AND NOT s.landed AND l.updated IS NOT NULL AND (s.updated IS NULL OR l.updated > s.updated)
