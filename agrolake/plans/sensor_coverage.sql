-- Per sensor span, hour and file counts, and nulls among latest values.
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
f AS (SELECT sensor_id, count(DISTINCT source_file) AS n_files FROM n GROUP BY 1)
SELECT l.sensor_id, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS n_hours, any_value(f.n_files) AS n_files,
       count(*) FILTER (WHERE air_temperature IS NULL) AS null_air_temperature,
       count(*) FILTER (WHERE air_humidity IS NULL) AS null_air_humidity,
       count(*) FILTER (WHERE soil_temperature IS NULL) AS null_soil_temperature,
       count(*) FILTER (WHERE soil_moisture IS NULL) AS null_soil_moisture
FROM l JOIN f USING (sensor_id) GROUP BY l.sensor_id
