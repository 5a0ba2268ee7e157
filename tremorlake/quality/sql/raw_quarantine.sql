-- uses: judged_rows
SELECT id, time, updated, array_to_string(broken, ',') AS reasons FROM judged_rows WHERE len(broken) > 0
