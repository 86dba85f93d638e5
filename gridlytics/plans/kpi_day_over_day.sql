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
daily AS (
  SELECT CAST(created AS DATE) AS dt, sum(CAST(charging_fees AS DOUBLE)) AS revenue, CAST(count(*) AS DOUBLE) AS orders,
         sum(CAST(kwh_total AS DOUBLE)) AS energy_kwh FROM valid GROUP BY 1
), sd AS (
  SELECT CAST(c.record_time AS DATE) AS dt, sum(c.in_use) / sum(s.device_count) AS utilization,
         sum(c.fault) / sum(s.device_count) AS fault_rate
  FROM cr c JOIN stations s USING (station_id) GROUP BY 1
), d AS (SELECT max(dt) AS d FROM daily WHERE dt IN (SELECT dt FROM sd)),
both_ AS (SELECT coalesce(a.dt, b.dt) AS dt, a.revenue, a.orders, a.energy_kwh, b.utilization, b.fault_rate
          FROM daily a FULL JOIN sd b USING (dt)),
long AS (
  SELECT dt, 'revenue' AS metric, revenue AS v FROM both_ UNION ALL SELECT dt, 'orders', orders FROM both_
  UNION ALL SELECT dt, 'energy_kwh', energy_kwh FROM both_ UNION ALL SELECT dt, 'utilization', utilization FROM both_
  UNION ALL SELECT dt, 'fault_rate', fault_rate FROM both_
), m(metric) AS (VALUES ('revenue'), ('orders'), ('energy_kwh'), ('utilization'), ('fault_rate'))
SELECT m.metric, c.v AS value, p.v AS previous,
       CASE WHEN p.v <> 0 THEN 100.0 * (c.v - p.v) / p.v END AS change_pct
FROM m LEFT JOIN long c ON c.metric = m.metric AND c.dt = (SELECT d FROM d)
LEFT JOIN long p ON p.metric = m.metric AND p.dt = (SELECT d FROM d) - 1
