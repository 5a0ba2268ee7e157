-- uses: offers
SELECT id, count(*) AS offers, min(fetched_at) AS first_fetched_at, max(mag) AS max_mag,
    min(cutoff - time) AS min_lateness_ms
FROM (
    SELECT *, (SELECT max(time) // 1000 * 1000 + 1000 FROM offers e WHERE e.run_date < o.run_date) AS cutoff
    FROM offers o WHERE id IS NOT NULL
)
GROUP BY id
HAVING count(*) FILTER (time < cutoff) = count(*)
