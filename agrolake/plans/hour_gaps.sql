-- Maximal runs of absent hours between each sensor's first and last present hour.
WITH sr AS (SELECT DISTINCT * FROM sensor_readings),
n AS (
  SELECT regexp_replace(sensor_id, '^\s+|\s+$', '', 'g') AS sensor_id, CAST(timestamp AS TIMESTAMP) AS hour,
         air_temperature, air_humidity, soil_temperature, soil_moisture, soil_ph, source_file, exported_at
  FROM sr
),
p AS (SELECT DISTINCT sensor_id, hour FROM n),
s AS (SELECT sensor_id, hour, lead(hour) OVER (PARTITION BY sensor_id ORDER BY hour) AS next_hour FROM p)
SELECT sensor_id, hour + INTERVAL 1 HOUR AS gap_start, next_hour - INTERVAL 1 HOUR AS gap_end,
       CAST(date_diff('hour', hour, next_hour) - 1 AS BIGINT) AS n_missing
FROM s WHERE next_hour IS NOT NULL AND date_diff('hour', hour, next_hour) > 1
