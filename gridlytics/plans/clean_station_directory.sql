WITH k AS (
  SELECT * FROM stations
  WHERE coalesce(trim(station_name) <> '', false) AND longitude IS NOT NULL AND latitude IS NOT NULL
    AND NOT (longitude = 0 AND latitude = 0)
), b AS (
  SELECT station_id, trim(split_part(station_name, '(', 1)) AS base_name, longitude, latitude, price FROM k
)
SELECT station_id, base_name,
       coalesce(longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90 AND price > 0 AND price <= 100, false) AS valid
FROM b
QUALIFY row_number() OVER (PARTITION BY lower(base_name) ORDER BY station_id) = 1
