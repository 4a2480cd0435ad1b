-- Degree days above 10 degrees C per sensor and day, summed over the calendar year.
WITH sr AS (SELECT DISTINCT * FROM sensor_readings),
n AS (
  SELECT regexp_replace(sensor_id, '^\s+|\s+$', '', 'g') AS sensor_id, CAST(timestamp AS TIMESTAMP) AS hour,
         air_temperature, air_humidity, soil_temperature, soil_moisture, soil_ph, source_file, exported_at
  FROM sr
),
l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, hour ORDER BY exported_at DESC, source_file DESC) AS rn FROM n
  ) WHERE rn = 1
),
d AS (
  SELECT sensor_id, CAST(hour AS DATE) AS day,
         round(greatest((min(air_temperature) + max(air_temperature)) / 2 - 10, 0), 2) AS degree_days
  FROM l WHERE air_temperature IS NOT NULL GROUP BY 1, 2
)
SELECT a.sensor_id, a.day, a.degree_days, sum(b.degree_days) AS heat_sum, count(*) AS n_days
FROM d a JOIN d b ON a.sensor_id = b.sensor_id AND year(a.day) = year(b.day) AND b.day <= a.day
GROUP BY 1, 2, 3
