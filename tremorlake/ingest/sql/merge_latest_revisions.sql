-- uses: described_rows
SELECT id,
    CASE WHEN bool_and(landed) OVER (PARTITION BY id) THEN 'inserted' WHEN landed THEN 'updated' ELSE 'kept' END
        AS action,
    time, updated, mag, place, alert, status, felt, mmi, latitude, longitude, depth
FROM described_rows WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST, time DESC NULLS LAST, landed) = 1
