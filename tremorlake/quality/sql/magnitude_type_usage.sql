-- uses: raw_rows
SELECT magnitude_type_code, magnitude_type_desc, coalesce(uses, 0) AS row_count, coalesce(forms, 0) AS spellings,
    CASE WHEN uses IS NULL THEN 'unused' WHEN magnitude_type_desc IS NULL THEN 'unmapped' ELSE 'mapped' END AS coverage
FROM (SELECT magnitude_type_code, count(*) AS uses, count(DISTINCT magtype) AS forms FROM raw_rows GROUP BY 1)
FULL JOIN (
    SELECT trim(upper(magnitude_type_code), ' ') AS magnitude_type_code, min(magnitude_type_desc) AS magnitude_type_desc
    FROM magnitude_types GROUP BY 1
) USING (magnitude_type_code)
