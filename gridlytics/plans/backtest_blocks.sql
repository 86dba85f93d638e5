WITH st AS (
  SELECT * FROM stations
  WHERE station_id IS NOT NULL AND district IS NOT NULL AND trim(district) <> '' AND facility_type IS NOT NULL
    AND station_name IS NOT NULL AND trim(station_name) <> '' AND address IS NOT NULL AND trim(address) <> ''
    AND device_count IS NOT NULL AND open_time IS NOT NULL AND trim(open_time) <> '' AND update_time IS NOT NULL
    AND facility_type IN (1, 2, 3, 4) AND device_count > 0
    AND station_id IN (SELECT station_id FROM stations GROUP BY station_id HAVING count(*) = 1)
), wx AS (
  SELECT * FROM weather_days
  WHERE dt IS NOT NULL AND weekday IS NOT NULL AND holiday IS NOT NULL AND temp_high IS NOT NULL
    AND temp_low IS NOT NULL AND condition IS NOT NULL AND precipitation IS NOT NULL
    AND holiday IN (0, 1) AND condition BETWEEN 0 AND 4 AND temp_high >= temp_low AND precipitation >= 0
    AND dt IN (SELECT dt FROM weather_days GROUP BY dt HAVING count(*) = 1)
), ses AS (
  SELECT s.* FROM charge_sessions s JOIN stations d ON d.station_id = s.station_id
  WHERE s.session_id IS NOT NULL AND s.kwh_total IS NOT NULL AND s.charging_fees IS NOT NULL AND s.created IS NOT NULL
    AND s.ended IS NOT NULL AND s.start_hour IS NOT NULL AND s.end_hour IS NOT NULL AND s.charge_time_hrs IS NOT NULL
    AND s.weekday_text IS NOT NULL AND trim(s.weekday_text) <> '' AND s.platform IS NOT NULL AND trim(s.platform) <> ''
    AND s.user_id IS NOT NULL AND s.station_id IS NOT NULL AND s.district IS NOT NULL AND trim(s.district) <> ''
    AND s.manager_vehicle IS NOT NULL AND s.facility_type IS NOT NULL AND s.mon IS NOT NULL AND s.tues IS NOT NULL
    AND s.wed IS NOT NULL AND s.thurs IS NOT NULL AND s.fri IS NOT NULL AND s.sat IS NOT NULL AND s.sun IS NOT NULL
    AND s.session_id IN (SELECT session_id FROM charge_sessions GROUP BY session_id HAVING count(*) = 1)
    AND CAST(s.created AS DATE) IN (SELECT dt FROM weather_days WHERE dt IS NOT NULL)
    AND s.ended > s.created AND s.kwh_total >= 0 AND s.charging_fees >= 0 AND s.charge_time_hrs > 0
    AND s.facility_type = d.facility_type AND s.district = d.district
), snap AS (
  SELECT t.station_id, t.record_time, t.in_use, least(t.fault, greatest(d.device_count - t.in_use, 0)) AS fault,
         t.queue_count, t.charging_power_kw, t.cum_kwh_day
  FROM station_snapshots t JOIN stations d USING (station_id)
  WHERE t.station_id IS NOT NULL AND t.record_time IS NOT NULL AND t.in_use IS NOT NULL AND t.idle IS NOT NULL
    AND t.fault IS NOT NULL AND t.charging_power_kw IS NOT NULL AND t.queue_count IS NOT NULL AND t.cum_kwh_day IS NOT NULL
    AND t.in_use >= 0 AND t.idle >= 0 AND t.fault >= 0 AND t.queue_count >= 0 AND t.charging_power_kw >= 0
    AND t.in_use <= d.device_count AND CAST(epoch(t.record_time) AS BIGINT) % 900 = 0
    AND NOT EXISTS (SELECT 1 FROM station_snapshots x WHERE x.station_id = t.station_id AND x.record_time = t.record_time
                    GROUP BY x.station_id, x.record_time HAVING count(*) > 1)
), v AS (
  SELECT station_id, CAST(kwh_total AS DOUBLE) AS kwh, CAST(charging_fees AS DOUBLE) AS fee,
         CAST(epoch(created) AS BIGINT) AS s, CAST(epoch(ended) AS BIGINT) AS e FROM ses
), alloc AS (
  SELECT v.*, unnest(generate_series((s // 900) * 900, ((e - 1) // 900) * 900, 900)) AS bucket FROM v
), energy AS (
  SELECT station_id, (bucket // 3600) * 3600 AS h,
         sum(kwh * (least(e, bucket + 900) - greatest(s, bucket)) / (e - s)) AS load_kwh,
         sum(fee * (least(e, bucket + 900) - greatest(s, bucket)) / (e - s)) AS revenue
  FROM alloc GROUP BY 1, 2
), bounds AS (
  SELECT (least((SELECT min(bucket) FROM alloc), (SELECT CAST(epoch(min(dt)) AS BIGINT) FROM wx)) // 3600) * 3600 AS lo,
         (greatest((SELECT max(bucket) FROM alloc), (SELECT CAST(epoch(max(dt)) AS BIGINT) + 86400 - 900 FROM wx)) // 3600) * 3600 AS hi
), grid AS (
  SELECT st.station_id, st.device_count, st.district, st.facility_type, unnest(generate_series(b.lo, b.hi, 3600)) AS h FROM st, bounds b
), orders AS (
  SELECT station_id, (CAST(epoch(created) AS BIGINT) // 3600) * 3600 AS h, count(*) AS orders, count(DISTINCT user_id) AS users
  FROM ses GROUP BY 1, 2
), snaps AS (
  SELECT station_id, (CAST(epoch(record_time) AS BIGINT) // 3600) * 3600 AS h, count(*) AS n,
         avg(in_use) AS in_use, avg(fault) AS fault, avg(queue_count) AS queue,
         sum(charging_power_kw * 0.25) AS telemetry, max(cum_kwh_day) > 0 AS cum_positive
  FROM snap GROUP BY 1, 2
), panel AS (
  SELECT g.station_id, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(g.h) AS event_hour,
         coalesce(en.load_kwh, 0.0) AS load_kwh, coalesce(en.revenue, 0.0) AS revenue,
         coalesce(o.orders, 0) AS orders, coalesce(o.users, 0) AS users,
         4 - coalesce(sn.n, 0) AS missing_snapshots,
         sn.in_use / g.device_count AS utilization, sn.fault / g.device_count AS fault_rate,
         w.holiday, w.condition, sn.queue AS queue_mean, sn.in_use AS in_use_mean, sn.fault AS fault_mean,
         coalesce(sn.n, 0) AS snapshots, sn.telemetry AS telemetry_kwh, coalesce(sn.cum_positive, false) AS cum_positive,
         g.device_count, g.district, g.facility_type,
         CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(g.h) AS DATE) AS dt
  FROM grid g
  LEFT JOIN energy en ON en.station_id = g.station_id AND en.h = g.h
  LEFT JOIN orders o ON o.station_id = g.station_id AND o.h = g.h
  LEFT JOIN snaps sn ON sn.station_id = g.station_id AND sn.h = g.h
  LEFT JOIN wx w ON w.dt = CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(g.h) AS DATE)
)
, ser AS (
  SELECT station_id, CAST(epoch(event_hour) AS BIGINT) // 3600 AS h, load_kwh AS y FROM panel
), presence AS (
  SELECT s.station_id, s.h,
         count(*) OVER (PARTITION BY s.station_id ORDER BY s.h RANGE BETWEEN 168 PRECEDING AND 1 PRECEDING) AS past,
         count(*) OVER (PARTITION BY s.station_id ORDER BY s.h RANGE BETWEEN CURRENT ROW AND 23 FOLLOWING) AS nxt
  FROM ser s
)
, org AS (
  SELECT station_id, h AS o, 'val' AS tag FROM presence WHERE h % 24 = 0 AND past = 168 AND nxt = 24 AND h >= (CAST(epoch(TIMESTAMP '2025-05-05 00:00:00') AS BIGINT) // 3600) AND h + 24 <= (CAST(epoch(TIMESTAMP '2025-05-19 00:00:00') AS BIGINT) // 3600)
  UNION ALL SELECT station_id, h AS o, 'test' AS tag FROM presence WHERE h % 24 = 0 AND past = 168 AND nxt = 24 AND h >= (CAST(epoch(TIMESTAMP '2025-05-19 00:00:00') AS BIGINT) // 3600) AND h + 24 <= (CAST(epoch(TIMESTAMP '2025-06-01 00:00:00') AS BIGINT) // 3600)
)
, steps AS (
  SELECT station_id, o, tag, unnest(range(1, 25)) AS step FROM org
), asks AS (
  SELECT station_id, o, tag, step, 'hour' AS kind, o - 1 AS at FROM steps
  UNION ALL SELECT station_id, o, tag, step, 'day', o + step - 1 - 24 FROM steps
  UNION ALL SELECT station_id, o, tag, step, 'week', o + step - 1 - 168 FROM steps
  UNION ALL SELECT station_id, o, tag, step, 'week8', o + step - 1 - 168 * k FROM steps, range(1, 9) t(k)
), fc AS (
  SELECT a.station_id, a.o, a.tag, CAST(a.step AS INT) AS step, a.kind,
         CASE WHEN avg(s.y) IS NOT NULL THEN greatest(avg(s.y), 0.0) END AS forecast_kwh
  FROM asks a LEFT JOIN ser s ON s.station_id = a.station_id AND s.h = a.at
  GROUP BY a.station_id, a.o, a.tag, a.step, a.kind
), rws AS (
  SELECT f.*, s.y AS actual, s.y - f.forecast_kwh AS residual
  FROM fc f LEFT JOIN ser s ON s.station_id = f.station_id AND s.h = f.o + f.step - 1
), champ AS (
  SELECT station_id, kind FROM (
    SELECT station_id, kind, avg(abs(actual - forecast_kwh)) AS mae,
           CASE kind WHEN 'hour' THEN 0 WHEN 'day' THEN 1 WHEN 'week' THEN 2 ELSE 3 END AS prio
    FROM rws WHERE tag = 'val' AND actual IS NOT NULL AND forecast_kwh IS NOT NULL GROUP BY station_id, kind)
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY mae, prio) = 1
)
, t AS (
  SELECT r.* FROM rws r JOIN champ c USING (station_id, kind) WHERE r.tag = 'test'
), days AS (
  SELECT station_id, o, ntile(3) OVER (PARTITION BY station_id ORDER BY o) AS block FROM (SELECT DISTINCT station_id, o FROM t)
), m AS (
  SELECT t.station_id, d.block, count(*) AS n, avg(abs(actual - forecast_kwh)) AS mae,
         sqrt(avg((actual - forecast_kwh) * (actual - forecast_kwh))) AS rmse
  FROM t JOIN days d USING (station_id, o) WHERE actual IS NOT NULL AND forecast_kwh IS NOT NULL GROUP BY 1, 2
)
SELECT d.station_id, CAST(d.block AS INT) AS block, count(*) AS days, coalesce(any_value(m.n), 0) AS n,
       any_value(m.mae) AS mae, any_value(m.rmse) AS rmse
FROM days d LEFT JOIN m USING (station_id, block) GROUP BY d.station_id, d.block
