-- Mean of the valid readings per file, place and day, rounded half to even on the hundredths.
WITH parsed AS (
    SELECT file_name, place_id, reading,
           CASE WHEN regexp_full_match(obs_date, '[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(obs_date, '%Y-%m-%d-%H-%M') END AS ts
    FROM station_readings
), bad AS (
    SELECT file_name FROM parsed GROUP BY file_name HAVING count(*) FILTER (WHERE ts IS NULL) > 0
)
SELECT file_name, place_id, CAST(ts AS DATE) AS date,
       CAST(round_even(avg(CASE WHEN isnan(reading) THEN NULL ELSE reading END) * 100, 0) AS DOUBLE) / 100 AS mean
FROM parsed
WHERE file_name NOT IN (SELECT file_name FROM bad) AND place_id IS NOT NULL
GROUP BY file_name, place_id, CAST(ts AS DATE)
