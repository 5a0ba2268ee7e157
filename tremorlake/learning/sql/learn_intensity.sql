-- uses: identified_events
-- Two simple regressions in turn: on magnitude, then on the part of depth that magnitude doesn't explain.
WITH kept AS (
    SELECT id, mmi, mag, ln(depth + 10) AS log_depth, if(mmi IS NULL, NULL, mag) AS fitted_mag
    FROM identified_events WHERE mag BETWEEN -2 AND 10 AND depth > -10
), on_magnitude AS (
    SELECT id, mmi,
        regr_intercept(mmi, mag) OVER () + regr_slope(mmi, mag) OVER () * mag AS first_guess,
        log_depth - regr_intercept(log_depth, fitted_mag) OVER () - regr_slope(log_depth, fitted_mag) OVER () * mag
            AS own_depth
    FROM kept
)
SELECT id, mmi, first_guess + regr_slope(mmi, own_depth) OVER () * own_depth AS predicted_mmi,
    coalesce(mmi, predicted_mmi) AS filled_mmi
FROM on_magnitude
