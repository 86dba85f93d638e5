WITH chosen AS (
  SELECT station_id FROM charge_sessions WHERE station_id IS NOT NULL GROUP BY station_id
  ORDER BY count(*) DESC, station_id LIMIT 5
), ses AS (SELECT * FROM charge_sessions WHERE station_id IN (SELECT station_id FROM chosen))
SELECT 'stations' AS table_name, (SELECT count(*) FROM stations WHERE station_id IN (SELECT station_id FROM chosen)) AS rows
UNION ALL SELECT 'charge_sessions', (SELECT count(*) FROM ses)
UNION ALL SELECT 'station_snapshots', (SELECT count(*) FROM station_snapshots WHERE station_id IN (SELECT station_id FROM chosen))
UNION ALL SELECT 'weather_days', (SELECT count(*) FROM weather_days)
UNION ALL SELECT 'bms_readings', (SELECT count(*) FROM bms_readings WHERE session_id IN (SELECT session_id FROM ses))
