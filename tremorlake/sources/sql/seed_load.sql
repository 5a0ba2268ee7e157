SELECT *, length(magnitude_type_code) <= 20 AND length(magnitude_type_desc) <= 100 AS within_limits
FROM magnitude_types
