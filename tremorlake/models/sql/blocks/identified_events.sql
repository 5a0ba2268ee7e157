-- uses: current_events
SELECT * FROM current_events WHERE id IS NOT NULL
