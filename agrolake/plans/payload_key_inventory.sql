-- Keys of status-200 JSON-object bodies, top level and inside hourly.
WITH r AS (SELECT DISTINCT response_id, body FROM weather_responses WHERE status_code = 200),
o AS (SELECT response_id, body FROM r WHERE body IS NOT NULL AND json_valid(body)),
o2 AS (SELECT * FROM o WHERE json_type(body) = 'OBJECT'),
k AS (
  SELECT DISTINCT response_id, unnest(json_keys(body)) AS key_path FROM o2
  UNION
  SELECT DISTINCT response_id, 'hourly.' || unnest(json_keys(body, '$.hourly')) AS key_path
  FROM o2 WHERE json_type(body, '$.hourly') = 'OBJECT'
)
SELECT key_path, count(DISTINCT response_id) AS n_responses,
       key_path IN ('hourly', 'hourly.time', 'hourly.temperature_2m', 'hourly.relative_humidity_2m',
                    'hourly.soil_temperature_0cm', 'hourly.soil_moisture_0_to_1cm') AS expected
FROM k GROUP BY key_path
