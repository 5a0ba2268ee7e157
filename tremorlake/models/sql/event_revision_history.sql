-- uses: described_rows
SELECT id, row_number() OVER versions AS version_no, make_timestamp(updated * 1000) AS valid_from,
    coalesce(make_timestamp((lead(updated) OVER versions - 1) * 1000), TIMESTAMP '9999-12-31') AS valid_to,
    lead(id) OVER versions IS NULL AS is_current, mag, lag(mag) OVER versions AS previous_mag, alert, status
FROM (
    SELECT * FROM described_rows WHERE id IS NOT NULL AND updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, time, updated ORDER BY landed) = 1
)
WINDOW versions AS (PARTITION BY id ORDER BY updated, time NULLS FIRST)
