-- uses: raw_rows
-- DuckDB counts edits in bytes, so each pair is first respelt with one byte per code point.
WITH unknown AS (
    SELECT ending, count(*) AS row_count FROM raw_rows
    WHERE contains(place, ',') AND ending != '' AND country IS NULL GROUP BY ending
), pairs AS (
    SELECT ending, country_name, regexp_extract_all(ending, '(?s).') AS a,
        regexp_extract_all(lower(trim(country_name, ' ')), '(?s).') AS b
    FROM unknown JOIN countries ON abs(length(ending) - length(trim(country_name, ' '))) <= 2
), nearest AS (
    SELECT ending, country_name, levenshtein(
        array_to_string([chr(coalesce(list_position(b, letter), 127)) FOR letter IN a], ''),
        array_to_string([chr(list_position(b, letter)) FOR letter IN b], '')) AS edits
    FROM pairs
    QUALIFY edits <= 2 AND row_number() OVER (PARTITION BY ending ORDER BY edits, country_name) = 1
)
SELECT ending, row_count, country_name AS country, edits FROM unknown LEFT JOIN nearest USING (ending)
