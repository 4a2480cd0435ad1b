-- Each distinct response once, with its fetch day.
SELECT DISTINCT response_id, sensor_id, fetched_at, status_code, body, error, CAST(fetched_at AS DATE) AS fetch_day
FROM weather_responses
