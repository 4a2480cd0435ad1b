-- Every hour between a sensor's first and last, each missing measure from the nearest sensor within 50 km that has it.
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
site AS (
  SELECT sensor_id, radians(latitude) AS lat, radians(longitude) AS lon FROM field_sites
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
),
near AS (
  SELECT * FROM (
    SELECT a.sensor_id, b.sensor_id AS giver, 2 * 6371 * asin(sqrt(least(1, pow(sin((a.lat - b.lat) / 2), 2)
             + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)))) AS km
    FROM site a JOIN site b ON a.sensor_id <> b.sensor_id
  ) WHERE km <= 50
),
o AS (
  SELECT near.sensor_id, l.hour,
         arg_min(air_temperature, (km, giver)) FILTER (air_temperature IS NOT NULL) AS t,
         arg_min(air_humidity, (km, giver)) FILTER (air_humidity IS NOT NULL) AS h,
         arg_min(soil_temperature, (km, giver)) FILTER (soil_temperature IS NOT NULL) AS st,
         arg_min(soil_moisture, (km, giver)) FILTER (soil_moisture IS NOT NULL) AS sm
  FROM near JOIN l ON l.sensor_id = near.giver GROUP BY 1, 2
),
every AS (
  SELECT sensor_id, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM l GROUP BY sensor_id
)
SELECT e.sensor_id, e.hour, coalesce(air_temperature, t) AS air_temperature, coalesce(air_humidity, h) AS air_humidity,
       coalesce(soil_temperature, st) AS soil_temperature, coalesce(soil_moisture, sm) AS soil_moisture,
       CAST(air_temperature IS NULL AND t IS NOT NULL AS INT) + CAST(air_humidity IS NULL AND h IS NOT NULL AS INT)
         + CAST(soil_temperature IS NULL AND st IS NOT NULL AS INT) + CAST(soil_moisture IS NULL AND sm IS NOT NULL AS INT) AS n_filled
FROM every e LEFT JOIN l USING (sensor_id, hour) LEFT JOIN o USING (sensor_id, hour)
