WITH k AS (
  SELECT station_id, record_time, count(*) AS n FROM station_snapshots GROUP BY 1, 2
), x AS (
  SELECT t.*, s.device_count AS dev
  FROM station_snapshots t JOIN stations s USING (station_id) JOIN k USING (station_id, record_time)
  WHERE k.n = 1
    AND t.station_id IS NOT NULL AND t.record_time IS NOT NULL AND t.in_use IS NOT NULL AND t.idle IS NOT NULL
    AND t.fault IS NOT NULL AND t.charging_power_kw IS NOT NULL AND t.queue_count IS NOT NULL AND t.cum_kwh_day IS NOT NULL
    AND t.in_use >= 0 AND t.idle >= 0 AND t.fault >= 0 AND t.queue_count >= 0 AND t.charging_power_kw >= 0
    AND t.in_use <= s.device_count AND CAST(epoch(t.record_time) AS BIGINT) % 900 = 0
), cr AS (
  SELECT station_id, record_time, in_use,
         dev - in_use - least(fault, greatest(dev - in_use, 0)) AS idle,
         least(fault, greatest(dev - in_use, 0)) AS fault,
         fault AS fault_raw, idle AS idle_raw, (in_use + idle + fault <> dev) AS conflict
  FROM x
)
, ok AS (SELECT * FROM charge_sessions WHERE created < ended),
valid AS (SELECT * FROM ok WHERE session_id IN (SELECT session_id FROM ok GROUP BY session_id HAVING count(*) = 1)),
per AS (
  SELECT station_id, CAST(created AS DATE) AS dt, count(*) AS sessions, sum((epoch(ended) - epoch(created)) / 60.0) AS minutes
  FROM valid GROUP BY 1, 2
), fa AS (SELECT station_id, CAST(record_time AS DATE) AS dt, avg(fault) AS f FROM cr GROUP BY 1, 2),
xx AS (
  SELECT p.*, s.device_count AS dev, f.f,
         CASE WHEN s.device_count > 0 THEN least(1.0, p.minutes / (s.device_count * 1440.0)) END AS utilization
  FROM per p LEFT JOIN stations s USING (station_id) LEFT JOIN fa f USING (station_id, dt)
)
SELECT station_id, dt, sessions, minutes, utilization,
       CAST(round(utilization * dev) AS INT) AS busy,
       CASE WHEN dev > 0 THEN CAST(greatest(dev - CAST(round(utilization * dev) AS INT) - coalesce(CAST(round(f) AS INT), 0), 0) AS INT) END AS idle,
       coalesce(CAST(round(f) AS INT), 0) AS faulty
FROM xx
