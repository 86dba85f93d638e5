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
), d AS (
  SELECT cr.*, q.queue_count, s.device_count AS dev FROM cr JOIN station_snapshots q USING (station_id, record_time)
  JOIN stations s USING (station_id)
  WHERE CAST(record_time AS DATE) = (SELECT max(CAST(record_time AS DATE)) FROM cr)
), agg AS (
  SELECT station_id, max(record_time) AS last_time, max(fault) AS max_fault,
         arg_min(record_time, (-fault, record_time)) AS max_fault_time, max(queue_count) AS max_queue,
         arg_min(record_time, (-queue_count, record_time)) AS max_queue_time,
         sum(fault) / sum(dev) AS fault_rate, sum(in_use) / sum(dev) AS util, any_value(dev) AS dev
  FROM d GROUP BY station_id
), status AS (
  SELECT *, CAST(least(100, greatest(0, round(100 - 200 * fault_rate - 30 * max_fault / dev - least(2.5 * max_queue, 15)
                 - 50 * greatest(0, util - 0.85)))) AS INT) AS health,
         CASE WHEN max_fault > 0 THEN 'fault' WHEN util >= 0.7 OR max_queue > 0 THEN 'busy' ELSE 'normal' END AS level
  FROM agg
)
SELECT 'fault' AS kind, CAST(row_number() OVER (ORDER BY max_fault DESC, station_id) AS INT) AS position, station_id, max_fault AS value
FROM status WHERE max_fault > 0 QUALIFY row_number() OVER (ORDER BY max_fault DESC, station_id) <= 3
UNION ALL
SELECT 'queue', CAST(row_number() OVER (ORDER BY max_queue DESC, station_id) AS INT), station_id, max_queue
FROM status WHERE max_queue > 0 QUALIFY row_number() OVER (ORDER BY max_queue DESC, station_id) <= 4
