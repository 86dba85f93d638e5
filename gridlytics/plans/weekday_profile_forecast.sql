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
, hourly AS (
  SELECT c.station_id, CAST(c.record_time AS DATE) AS dt, hour(c.record_time) AS hour, avg(q.charging_power_kw) AS actual
  FROM cr c JOIN station_snapshots q USING (station_id, record_time) GROUP BY 1, 2, 3
), last AS (SELECT max(dt) AS l FROM hourly),
targets AS (SELECT DISTINCT station_id, CAST((SELECT l FROM last) + 1 AS DATE) AS dt, hour, CAST(NULL AS DOUBLE) AS actual FROM hourly),
allrows AS (SELECT * FROM hourly UNION ALL SELECT * FROM targets),
f AS (
  SELECT *, avg(actual) OVER (PARTITION BY station_id, hour, isodow(dt) ORDER BY dt ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS forecast
  FROM allrows
), mape AS (
  SELECT station_id, avg(abs(forecast - actual) / actual) AS m FROM f, last
  WHERE dt <= l AND dt > l - 14 AND actual > 1 AND forecast IS NOT NULL GROUP BY station_id
)
SELECT f.station_id, CAST(f.hour AS INT) AS hour, f.forecast AS forecast_kw,
       f.forecast * (1 - least(0.28, greatest(0.10, 1.28 * coalesce(m.m, 0.12)))) AS lower_kw,
       f.forecast * (1 + least(0.28, greatest(0.10, 1.28 * coalesce(m.m, 0.12)))) AS upper_kw
FROM f LEFT JOIN mape m USING (station_id), last WHERE f.dt = l + 1
