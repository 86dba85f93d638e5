WITH slots AS (
  SELECT s.station_id, unnest(generate_series(TIMESTAMP '2025-03-03 00:00:00', TIMESTAMP '2025-05-31 23:45:00', INTERVAL 15 MINUTE)) AS slot
  FROM stations s
), days AS (
  SELECT unnest(generate_series(DATE '2025-03-03', DATE '2025-05-31', INTERVAL 1 DAY)) AS d
)
SELECT 'snapshot' AS kind, station_id, slot FROM slots
WHERE NOT EXISTS (SELECT 1 FROM station_snapshots t WHERE t.station_id = slots.station_id AND t.record_time = slots.slot)
UNION ALL
SELECT 'weather', NULL, CAST(CAST(d AS DATE) AS TIMESTAMP) FROM days
WHERE CAST(d AS DATE) NOT IN (SELECT dt FROM weather_days WHERE dt IS NOT NULL)
