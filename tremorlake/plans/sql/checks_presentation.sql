-- uses: checks_marts
SELECT * REPLACE (model || '_view' AS model) FROM checks_marts
WHERE check_name IN ('not_null', 'unique', 'accepted_values')
    AND column_name NOT IN ('row_effective_date', 'row_expiry_date', 'dwh_create_timestamp')
