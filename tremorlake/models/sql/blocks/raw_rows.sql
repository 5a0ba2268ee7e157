-- uses: described_rows
SELECT * FROM described_rows WHERE NOT landed
