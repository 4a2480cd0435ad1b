-- One request per site with usable coordinates; coordinates as plain decimal text.
SELECT sensor_id, latitude, longitude,
       'temperature_2m,relative_humidity_2m,soil_temperature_0cm,soil_moisture_0_to_1cm' AS hourly,
       7 AS past_days, 1 AS forecast_days,
       'https://weather.example/v1/forecast?latitude=' || regexp_replace(CAST(latitude AS VARCHAR), '\.0$', '')
         || '&longitude=' || regexp_replace(CAST(longitude AS VARCHAR), '\.0$', '')
         || '&hourly=temperature_2m%2Crelative_humidity_2m%2Csoil_temperature_0cm%2Csoil_moisture_0_to_1cm'
         || '&past_days=7&forecast_days=1' AS url
FROM field_sites
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
