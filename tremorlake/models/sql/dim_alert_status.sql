-- uses: raw_rows
SELECT alert_status_key, alert AS pager_alert_level, alert_rank AS pager_alert_rank, reviewed_by_human_flag,
    tsunami_flag, felt_by_human_flag, event_timestamp AS row_effective_date,
    TIMESTAMP '9999-12-31' AS row_expiry_date
FROM raw_rows
QUALIFY row_number() OVER (
    PARTITION BY alert, tsunami_flag, felt_by_human_flag
    ORDER BY time DESC NULLS LAST, updated DESC NULLS LAST, id DESC NULLS LAST) = 1
