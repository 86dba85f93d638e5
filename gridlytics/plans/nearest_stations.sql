WITH placed AS (
  SELECT station_id, latitude AS lat, longitude AS lon FROM stations
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
), targets AS (
  SELECT * FROM placed WHERE station_id IN (SELECT station_id FROM piles)
), pairs AS (
  SELECT p.station_id AS point_station_id, t.station_id,
         2 * 6371.0 * asin(sqrt(least(1.0,
           pow(sin(radians(t.lat - p.lat) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(t.lat)) * pow(sin(radians(t.lon - p.lon) / 2), 2)))) AS distance_km
  FROM placed p CROSS JOIN targets t
)
SELECT point_station_id, CAST(row_number() OVER (PARTITION BY point_station_id ORDER BY distance_km, station_id) AS INT) AS rank,
       station_id, distance_km
FROM pairs
QUALIFY row_number() OVER (PARTITION BY point_station_id ORDER BY distance_km, station_id) <= 3
