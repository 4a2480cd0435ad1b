-- Sites with missing, out-of-range, zero or shared coordinates (first problem wins).
WITH spot AS (
  SELECT latitude, longitude, count(*) AS n FROM field_sites
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2
),
p AS (
  SELECT s.sensor_id, s.latitude, s.longitude,
         CASE WHEN s.latitude IS NULL OR s.longitude IS NULL THEN 'missing'
              WHEN s.latitude < -90 OR s.latitude > 90 OR s.longitude < -180 OR s.longitude > 180 THEN 'out_of_range'
              WHEN s.latitude = 0 AND s.longitude = 0 THEN 'zero_point'
              WHEN spot.n > 1 THEN 'shared' END AS problem
  FROM field_sites s LEFT JOIN spot ON s.latitude = spot.latitude AND s.longitude = spot.longitude
)
SELECT * FROM p WHERE problem IS NOT NULL
