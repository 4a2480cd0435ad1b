-- Spans in which the current export of a sensor hour kept its four measures.
WITH sr AS (SELECT DISTINCT * FROM sensor_readings),
n AS (
  SELECT regexp_replace(sensor_id, '^\s+|\s+$', '', 'g') AS sensor_id, CAST(timestamp AS TIMESTAMP) AS hour,
         air_temperature, air_humidity, soil_temperature, soil_moisture, soil_ph, source_file, exported_at
  FROM sr
),
c AS (
  SELECT *, {'a': air_temperature, 'b': air_humidity, 'c': soil_temperature, 'd': soil_moisture} AS v FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, hour, exported_at ORDER BY source_file DESC) AS rn FROM n
  ) WHERE rn = 1
),
s AS (
  SELECT *, row_number() OVER w AS i, lag(CAST(v AS VARCHAR)) OVER w AS before FROM c
  WINDOW w AS (PARTITION BY sensor_id, hour ORDER BY exported_at)
),
k AS (SELECT * FROM s WHERE i = 1 OR before <> CAST(v AS VARCHAR))
SELECT sensor_id, hour, exported_at AS valid_from,
       lead(exported_at) OVER (PARTITION BY sensor_id, hour ORDER BY exported_at) AS valid_to,
       air_temperature, air_humidity, soil_temperature, soil_moisture
FROM k
