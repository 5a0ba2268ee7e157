-- uses: described_rows
SELECT id, updated, max(max(alert_rank)) OVER earlier AS from_rank, max(alert_rank) AS to_rank,
    updated - min(updated) OVER earlier AS since_first_ms
FROM described_rows WHERE id IS NOT NULL AND updated IS NOT NULL AND alert_rank IS NOT NULL
GROUP BY id, updated
WINDOW earlier AS (PARTITION BY id ORDER BY updated ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY to_rank > from_rank
