-- uses: identified_events
SELECT country, min_mag, count(*) AS events, avg(mag) AS mean_mag,
    if(count(*) < 20, NULL, log10(exp(1)) / (avg(mag) - min_mag + 0.05)) AS b_value
FROM identified_events JOIN (SELECT halves / 2 AS min_mag FROM range(10, 19) AS steps(halves)) ON mag >= min_mag
WHERE mag <= 10 AND lower(event_type) = 'earthquake'
GROUP BY country, min_mag
