-- Logged calls for sensors not registered in field_sites.
WITH r AS (SELECT DISTINCT response_id, sensor_id, fetched_at FROM weather_responses)
SELECT sensor_id, count(*) AS n_calls, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM r WHERE sensor_id NOT IN (SELECT sensor_id FROM field_sites)
GROUP BY sensor_id
