-- uses: raw_rows
SELECT * FROM raw_rows
QUALIFY row_number() OVER (PARTITION BY id ORDER BY time DESC NULLS LAST, updated DESC NULLS LAST) = 1
