-- Sensor hours where latest handoff and latest API values differ, per measure.
-- Latest accepted value per (sensor_id, time text).
WITH r AS (SELECT DISTINCT response_id, sensor_id, fetched_at, status_code, body, error FROM weather_responses),
c AS (
  SELECT *,
    CASE WHEN status_code IS DISTINCT FROM 200 THEN NULL
         WHEN body IS NULL OR NOT json_valid(body) THEN 'invalid_json'
         WHEN json_type(body) <> 'OBJECT' THEN 'invalid_json'
         WHEN coalesce(json_type(body, '$.hourly'), '') <> 'OBJECT' THEN 'missing_hourly'
         WHEN coalesce(json_type(body, '$.hourly.time'), '') <> 'ARRAY' THEN 'missing_time'
         WHEN NOT coalesce(list_bool_and(list_transform(json_extract(body, '$.hourly.time[*]'),
                                                       lambda x: json_type(x) = 'VARCHAR')), true) THEN 'bad_time'
         WHEN coalesce(json_type(body, '$.hourly.temperature_2m'), '') <> 'ARRAY'
           OR coalesce(json_type(body, '$.hourly.relative_humidity_2m'), '') <> 'ARRAY'
           OR coalesce(json_type(body, '$.hourly.soil_temperature_0cm'), '') <> 'ARRAY'
           OR coalesce(json_type(body, '$.hourly.soil_moisture_0_to_1cm'), '') <> 'ARRAY' THEN 'missing_measure'
         WHEN json_array_length(body, '$.hourly.temperature_2m') < json_array_length(body, '$.hourly.time')
           OR json_array_length(body, '$.hourly.relative_humidity_2m') < json_array_length(body, '$.hourly.time')
           OR json_array_length(body, '$.hourly.soil_temperature_0cm') < json_array_length(body, '$.hourly.time')
           OR json_array_length(body, '$.hourly.soil_moisture_0_to_1cm') < json_array_length(body, '$.hourly.time') THEN 'short_measure'
         WHEN NOT coalesce(list_bool_and(list_transform(list_slice(json_extract(body, '$.hourly.temperature_2m[*]'), 1, json_array_length(body, '$.hourly.time')),
                                                       lambda x: json_type(x) IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))), true)
           OR NOT coalesce(list_bool_and(list_transform(list_slice(json_extract(body, '$.hourly.relative_humidity_2m[*]'), 1, json_array_length(body, '$.hourly.time')),
                                                       lambda x: json_type(x) IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))), true)
           OR NOT coalesce(list_bool_and(list_transform(list_slice(json_extract(body, '$.hourly.soil_temperature_0cm[*]'), 1, json_array_length(body, '$.hourly.time')),
                                                       lambda x: json_type(x) IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))), true)
           OR NOT coalesce(list_bool_and(list_transform(list_slice(json_extract(body, '$.hourly.soil_moisture_0_to_1cm[*]'), 1, json_array_length(body, '$.hourly.time')),
                                                       lambda x: json_type(x) IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))), true) THEN 'bad_value'
    END AS problem
  FROM r
),
f AS (SELECT *, status_code IS NOT DISTINCT FROM 200 AND problem IS NULL AS accepted FROM c),
arr AS (
  SELECT response_id, sensor_id, fetched_at,
         list_transform(json_extract(body, '$.hourly.time[*]'), lambda x: json_extract_string(x, '$')) AS t,
         list_transform(json_extract(body, '$.hourly.temperature_2m[*]'), lambda x: TRY_CAST(x AS DOUBLE)) AS m0,
         list_transform(json_extract(body, '$.hourly.relative_humidity_2m[*]'), lambda x: TRY_CAST(x AS DOUBLE)) AS m1,
         list_transform(json_extract(body, '$.hourly.soil_temperature_0cm[*]'), lambda x: TRY_CAST(x AS DOUBLE)) AS m2,
         list_transform(json_extract(body, '$.hourly.soil_moisture_0_to_1cm[*]'), lambda x: TRY_CAST(x AS DOUBLE)) AS m3
  FROM f WHERE accepted
),
h AS (
  SELECT response_id, sensor_id, fetched_at, g.i AS pos, t[g.i + 1] AS timestamp,
         m0[g.i + 1] AS air_temperature, m1[g.i + 1] AS air_humidity,
         m2[g.i + 1] AS soil_temperature, m3[g.i + 1] AS soil_moisture
  FROM arr, range(len(t)) AS g(i)
),
api AS (
  SELECT * FROM (
    SELECT sensor_id, CAST(timestamp AS TIMESTAMP) AS hour, air_temperature, air_humidity, soil_temperature, soil_moisture,
           row_number() OVER (PARTITION BY sensor_id, CAST(timestamp AS TIMESTAMP) ORDER BY fetched_at DESC, response_id DESC, pos ASC) AS rn
    FROM h
  ) WHERE rn = 1
),
sr AS (SELECT DISTINCT * FROM sensor_readings),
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
j AS (SELECT l.sensor_id, l.hour,
             l.air_temperature AS e0, api.air_temperature AS a0, l.air_humidity AS e1, api.air_humidity AS a1,
             l.soil_temperature AS e2, api.soil_temperature AS a2, l.soil_moisture AS e3, api.soil_moisture AS a3
      FROM l JOIN api ON l.sensor_id = api.sensor_id AND l.hour = api.hour)
SELECT * FROM (
  SELECT sensor_id, hour, 'air_temperature' AS measure, e0 AS export_value, a0 AS api_value FROM j WHERE e0 IS DISTINCT FROM a0
  UNION ALL SELECT sensor_id, hour, 'air_humidity', e1, a1 FROM j WHERE e1 IS DISTINCT FROM a1
  UNION ALL SELECT sensor_id, hour, 'soil_temperature', e2, a2 FROM j WHERE e2 IS DISTINCT FROM a2
  UNION ALL SELECT sensor_id, hour, 'soil_moisture', e3, a3 FROM j WHERE e3 IS DISTINCT FROM a3
)
