-- uses: feed_flatten, last_success
SELECT * EXCLUDE (response_id, feature_index) FROM feed_flatten
WHERE mag >= 5 AND time >= epoch_ms(
    coalesce((SELECT date_trunc('second', last_updated_time) FROM last_success), TIMESTAMP '2026-01-01'))
