-- uses: feed_flatten
SELECT f.*, fetched_at, CAST(fetched_at AS DATE) AS run_date
FROM feed_flatten f JOIN feed_responses USING (response_id)
WHERE mag >= 5 AND time >= epoch_ms(TIMESTAMP '2026-01-01')
