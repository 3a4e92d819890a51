-- Highest counting temperature per year from raw weather lines: line of at least 69
-- characters, year (12-15) and temperature (43-47) integers, temperature not +9999,
-- quality code (48) passed. Repeated lines do not change a maximum.
SELECT CAST(substr(line, 12, 4) AS INTEGER) AS year,
       max(CAST(substr(line, 43, 5) AS INTEGER)) / 10.0::DOUBLE AS max_temp_c
FROM weather_records
WHERE length(line) >= 69
  AND regexp_full_match(substr(line, 12, 4), '[+-]?[0-9]+')
  AND regexp_full_match(substr(line, 43, 5), '[+-]?[0-9]+')
  AND CAST(substr(line, 43, 5) AS INTEGER) <> 9999
  AND substr(line, 48, 1) IN ('0', '1', '4', '5', '9')
GROUP BY 1
