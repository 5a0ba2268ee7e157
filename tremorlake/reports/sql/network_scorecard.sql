-- uses: identified_events
SELECT lower(trim(net, ' ')) AS network, count(*) AS events,
    count(*) FILTER (reviewed_by_human_flag = 'Y') / count(*) AS reviewed_share,
    median(CAST(nst AS DOUBLE)) AS median_stations, median(gap) AS median_gap_deg, median(rms) AS median_rms_sec,
    median(dmin) AS median_dmin_deg, count(*) FILTER (gap > 180 OR nst < 10) AS poorly_located
FROM identified_events GROUP BY 1
