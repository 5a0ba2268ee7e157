-- uses: checks_staging, checks_marts, presentation_views
WITH staged AS (
    SELECT model AS node, count(*) FILTER (NOT passed) AS failed, (SELECT count(*) FROM quake_raw) AS size
    FROM checks_staging GROUP BY model
), marts AS (
    SELECT m.node, if(s.failed > 0, NULL, m.failed) AS failed, v.row_count AS size
    FROM (SELECT model AS node, count(*) FILTER (NOT passed) AS failed FROM checks_marts GROUP BY model) m
    JOIN presentation_views v ON v.view_name = m.node || '_view'
    LEFT JOIN staged s ON s.node = regexp_replace(m.node, '^(dim|fact)_', '')
)
SELECT node, CASE WHEN failed = 0 THEN 'passed' WHEN failed > 0 THEN 'failed' ELSE 'skipped' END AS status,
    failed AS failed_checks, if(failed IS NULL, NULL, size) AS row_count
FROM (
    SELECT * FROM staged
    UNION ALL SELECT 'magnitude_types', 0, count(*) FROM magnitude_types
    UNION ALL SELECT * FROM marts
    UNION ALL SELECT node || '_view', if(failed = 0, 0, NULL), size FROM marts
)
