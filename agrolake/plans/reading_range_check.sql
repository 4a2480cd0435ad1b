-- Distinct handoff rows and columns outside their declared ranges.
WITH sr AS (SELECT DISTINCT * FROM sensor_readings),
n AS (
  SELECT regexp_replace(sensor_id, '^\s+|\s+$', '', 'g') AS sensor_id, CAST(timestamp AS TIMESTAMP) AS hour,
         air_temperature, air_humidity, soil_temperature, soil_moisture, soil_ph, source_file, exported_at
  FROM sr
)
SELECT DISTINCT * FROM (
  SELECT sensor_id, hour, source_file, 'air_humidity' AS column_name, air_humidity AS value FROM n
  WHERE air_humidity < 0 OR air_humidity > 100
  UNION ALL
  SELECT sensor_id, hour, source_file, 'soil_moisture', soil_moisture FROM n WHERE soil_moisture < 0 OR soil_moisture > 1
  UNION ALL
  SELECT sensor_id, hour, source_file, 'soil_ph', soil_ph FROM n WHERE soil_ph < 6.0 OR soil_ph > 7.0
)
