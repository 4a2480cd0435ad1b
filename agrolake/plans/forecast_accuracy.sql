-- Error of air temperature forecasts against the latest report of the hour, per site and days ahead.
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
v AS (
  SELECT * FROM (
    SELECT *, CAST(timestamp AS TIMESTAMP) AS hour,
           row_number() OVER (PARTITION BY response_id, CAST(timestamp AS TIMESTAMP) ORDER BY pos) AS rn FROM h
  ) WHERE rn = 1 AND air_temperature IS NOT NULL
),
actual AS (
  SELECT sensor_id, hour, air_temperature AS actual FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, hour ORDER BY fetched_at DESC, response_id DESC) AS latest
    FROM v WHERE hour <= fetched_at
  ) WHERE latest = 1
)
SELECT sensor_id, CAST(date_diff('day', CAST(fetched_at AS DATE), CAST(hour AS DATE)) AS INTEGER) AS lead_days,
       count(*) AS n_forecasts, avg(air_temperature) AS mean_forecast, avg(actual) AS mean_actual,
       avg(abs(air_temperature - actual)) AS mean_absolute_error
FROM v JOIN actual USING (sensor_id, hour) WHERE hour > fetched_at
GROUP BY ALL
