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
), rules AS (
  SELECT id, station_id, period, price + service_fee AS unit,
         CAST(split_part(trim(start_time), ':', 1) AS INT) * 60 + CAST(split_part(trim(start_time), ':', 2) AS INT) AS s,
         CAST(split_part(trim(end_time), ':', 1) AS INT) * 60 + CAST(split_part(trim(end_time), ':', 2) AS INT) AS e
  FROM price_rules
  WHERE period IS NOT NULL AND price IS NOT NULL AND service_fee IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL
), minutes AS (  -- the price of every minute of the day
  SELECT st.station_id, st.price AS base, m FROM (SELECT DISTINCT station_id, price FROM stations) st, range(1440) t(m)
), band AS (
  SELECT station_id, m, arg_min(unit, CAST(period AS BIGINT) * 1000000000 + id) AS unit
  FROM minutes JOIN rules USING (station_id) WHERE s <= m AND m < e GROUP BY station_id, m
), first_rule AS (
  SELECT station_id, arg_min(unit, CAST(s AS BIGINT) * 1000000000 + id) AS unit FROM rules GROUP BY station_id
), price AS (
  SELECT a.station_id, a.m, round(coalesce(b.unit, f.unit, a.base, 1.0), 3) AS unit
  FROM minutes a LEFT JOIN band b ON b.station_id = a.station_id AND b.m = a.m LEFT JOIN first_rule f ON f.station_id = a.station_id
), v AS (
  SELECT session_id, station_id, CAST(kwh_total AS DOUBLE) AS kwh, CAST(charging_fees AS DOUBLE) AS fee,
         CAST(epoch(created) AS BIGINT) AS s, CAST(epoch(ended) AS BIGINT) AS e FROM ses
), used AS (  -- every minute in which a session draws energy
  SELECT v.*, unnest(generate_series(s // 60, (e - 1) // 60)) AS minute FROM v
), cost AS (
  SELECT u.session_id, sum(u.kwh * (least(u.e, (minute + 1) * 60) - greatest(u.s, minute * 60)) / (u.e - u.s) * p.unit) AS by_use
  FROM used u JOIN price p ON p.station_id = u.station_id AND p.m = u.minute % 1440 GROUP BY u.session_id
)
SELECT v.station_id, sum(v.kwh) AS kwh, sum(v.fee) AS charged, sum(v.kwh * p.unit) AS at_start, sum(c.by_use) AS by_use
FROM v JOIN cost c USING (session_id) JOIN price p ON p.station_id = v.station_id AND p.m = (v.s // 60) % 1440
GROUP BY v.station_id
