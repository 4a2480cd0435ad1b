-- First payload problem of each distinct status-200 response.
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
f AS (SELECT *, status_code IS NOT DISTINCT FROM 200 AND problem IS NULL AS accepted FROM c)
SELECT response_id, sensor_id, problem,
       CASE WHEN problem IS NULL THEN CAST(json_array_length(body, '$.hourly.time') AS INTEGER) END AS n_hours
FROM f WHERE status_code = 200
