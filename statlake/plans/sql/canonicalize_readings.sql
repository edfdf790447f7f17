-- Readings of files whose every minute timestamp is valid, with the day of each reading.
WITH parsed AS (
    SELECT file_name, place_id, reading,
           CASE WHEN regexp_full_match(obs_date, '[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(obs_date, '%Y-%m-%d-%H-%M') END AS ts
    FROM station_readings
), bad AS (
    SELECT file_name FROM parsed GROUP BY file_name HAVING count(*) FILTER (WHERE ts IS NULL) > 0
)
SELECT file_name, place_id, CAST(ts AS DATE) AS date, reading
FROM parsed
WHERE file_name NOT IN (SELECT file_name FROM bad)
