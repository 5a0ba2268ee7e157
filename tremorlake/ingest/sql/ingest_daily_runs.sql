-- uses: documents, offers
WITH RECURSIVE days AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY run_date) AS load_id, run_date, bool_and(usable) AS succeeds
    FROM (SELECT *, CAST(fetched_at AS DATE) AS run_date FROM documents) GROUP BY run_date
), candidates AS MATERIALIZED (
    SELECT load_id, id, time FROM offers JOIN days USING (run_date) WHERE succeeds
), points(load_id, point) AS (
    SELECT 0::BIGINT, NULL::BIGINT
    UNION ALL
    SELECT d.load_id, coalesce(
        (SELECT max(time) // 1000 * 1000 + 1000 FROM candidates c
            WHERE c.load_id = d.load_id AND time >= coalesce(p.point, 0)),
        p.point)
    FROM points p JOIN days d ON d.load_id = p.load_id + 1
), loaded AS (
    SELECT c.load_id FROM candidates c JOIN points p ON p.load_id = c.load_id - 1
    WHERE id IS NOT NULL AND time >= coalesce(point, 0)
    QUALIFY c.load_id = min(c.load_id) OVER (PARTITION BY id)
)
SELECT load_id, run_date, if(succeeds, 'SUCCESS', 'FAILURE') AS status,
    (SELECT count(*) FROM loaded l WHERE l.load_id = days.load_id) AS new_rows_ingested,
    if(succeeds, make_timestamp(point * 1000), NULL) AS last_updated_time
FROM days JOIN points USING (load_id)
