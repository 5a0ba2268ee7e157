-- uses: close_in_time
SELECT least(a.id, b.id) AS id_a, greatest(a.id, b.id) AS id_b, delay AS gap_ms, km AS distance_km,
    coalesce(list_contains([trim(piece, ' ') FOR piece IN string_split(a.ids, ',')], b.id)
        OR list_contains([trim(piece, ' ') FOR piece IN string_split(b.ids, ',')], a.id), false) AS already_linked
FROM close_in_time
WHERE delay <= 16000 AND km <= 100 AND lower(a.net) != lower(b.net) AND (delay > 0 OR a.id < b.id)
