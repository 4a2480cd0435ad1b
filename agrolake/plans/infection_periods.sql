-- Runs of at least 6 consecutive hours with a latest air humidity of 70 percent or more.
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
h AS (
  SELECT *, hour - to_hours(row_number() OVER (PARTITION BY sensor_id ORDER BY hour)) AS run
  FROM l WHERE air_humidity >= 70
)
SELECT sensor_id, min(hour) AS spell_start, max(hour) AS spell_end, count(*) AS n_hours,
       avg(air_temperature) AS mean_air_temperature
FROM h GROUP BY sensor_id, run HAVING count(*) >= 6
