SELECT CAST(day AS DATE) AS date_key, dayname(day) AS day_name, isodow(day) > 5 AS is_weekend,
    strftime(day, '%Y-%m') AS year_month
FROM generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2035-12-31', INTERVAL 1 DAY) AS days(day)
