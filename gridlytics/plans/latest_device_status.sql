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
SELECT station_id, record_time, cr.in_use AS busy, cr.idle, cr.fault, cr.fault_raw AS alarms, q.queue_count
FROM cr JOIN station_snapshots q USING (station_id, record_time)
WHERE record_time = (SELECT max(record_time) FROM cr)
