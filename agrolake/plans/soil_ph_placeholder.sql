-- Keyed pH placeholder for every distinct handed-off sensor hour.
WITH sr AS (SELECT DISTINCT * FROM sensor_readings),
n AS (
  SELECT regexp_replace(sensor_id, '^\s+|\s+$', '', 'g') AS sensor_id, CAST(timestamp AS TIMESTAMP) AS hour,
         air_temperature, air_humidity, soil_temperature, soil_moisture, soil_ph, source_file, exported_at
  FROM sr
),
p AS (SELECT DISTINCT sensor_id, hour FROM n)
SELECT sensor_id, hour,
       floor(600 + 100 * (CAST(CAST('0x' || substr(md5('ph|42|' || sensor_id || '|' || strftime(hour, '%Y-%m-%dT%H:%M')), 1, 8) AS BIGINT) AS DOUBLE) / 4294967296) + 0.5) / 100 AS soil_ph
FROM p
