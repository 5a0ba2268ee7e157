-- uses: current_events
SELECT alert_rank AS pager_alert_rank, magnitude_band, count(*) AS events,
    count(*) FILTER (tsunami = 1) AS tsunami_events, count(*) FILTER (felt > 0) AS felt_events,
    CAST(coalesce(sum(felt) FILTER (felt > 0), 0) AS BIGINT) AS felt_reports,
    avg(mmi) AS mean_mmi, avg(sig) AS mean_significance, max(cdi) AS max_cdi
FROM current_events GROUP BY ALL
