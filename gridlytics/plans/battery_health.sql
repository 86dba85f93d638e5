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
  SELECT t.station_id, t.record_time, t.in_use, least(t.fault, greatest(d.device_count - t.in_use, 0)) AS fault
  FROM station_snapshots t JOIN stations d USING (station_id)
  WHERE t.station_id IS NOT NULL AND t.record_time IS NOT NULL AND t.in_use IS NOT NULL AND t.idle IS NOT NULL
    AND t.fault IS NOT NULL AND t.charging_power_kw IS NOT NULL AND t.queue_count IS NOT NULL AND t.cum_kwh_day IS NOT NULL
    AND t.in_use >= 0 AND t.idle >= 0 AND t.fault >= 0 AND t.queue_count >= 0 AND t.charging_power_kw >= 0
    AND t.in_use <= d.device_count AND CAST(epoch(t.record_time) AS BIGINT) % 900 = 0
    AND NOT EXISTS (SELECT 1 FROM station_snapshots x WHERE x.station_id = t.station_id AND x.record_time = t.record_time
                    GROUP BY x.station_id, x.record_time HAVING count(*) > 1)
)
, bm AS (
  SELECT b.*, count(*) OVER (PARTITION BY b.session_id, b.record_time) AS dup, p.created AS pc, p.ended AS pe
  FROM bms_readings b LEFT JOIN ses p USING (session_id)
), bclean AS (
  SELECT * FROM bm
  WHERE session_id IS NOT NULL AND record_time IS NOT NULL AND soc IS NOT NULL AND pack_voltage_v IS NOT NULL
    AND charge_current_a IS NOT NULL AND max_cell_voltage_v IS NOT NULL AND min_cell_voltage_v IS NOT NULL
    AND max_temperature_c IS NOT NULL AND min_temperature_c IS NOT NULL AND available_energy_kw IS NOT NULL
    AND available_capacity_ah IS NOT NULL AND dup = 1 AND pc IS NOT NULL
    AND NOT coalesce(NOT (soc BETWEEN 0 AND 100) OR max_cell_voltage_v < min_cell_voltage_v
                     OR max_temperature_c < min_temperature_c OR record_time < pc OR record_time > pe, false)
), r AS (
  SELECT b.*, lag(soc) OVER (PARTITION BY session_id ORDER BY record_time) AS prev,
         first_value(soc) OVER (PARTITION BY session_id ORDER BY record_time) AS soc0,
         first_value(soc) OVER (PARTITION BY session_id ORDER BY record_time DESC) AS soc1
  FROM bclean b
), s AS (
  SELECT r.session_id, ses.user_id, any_value(soc1) - any_value(soc0) AS gain,
         any_value(CAST(ses.kwh_total AS DOUBLE)) * (epoch(max(record_time)) - epoch(min(record_time))) / any_value(epoch(ses.ended) - epoch(ses.created)) AS energy,
         coalesce(bool_or(soc < prev), false) AS falls,
         max(max_cell_voltage_v - min_cell_voltage_v) AS spread, max(max_temperature_c) AS hot
  FROM r JOIN ses USING (session_id) GROUP BY r.session_id, ses.user_id
)
SELECT user_id, count(*) AS sessions,
       100 * sum(energy) FILTER (WHERE gain > 0) / sum(gain) FILTER (WHERE gain > 0) AS capacity_kwh,
       count(*) FILTER (WHERE falls) AS soc_falls, max(spread) AS max_cell_spread_v, max(hot) AS max_temperature_c
FROM s GROUP BY user_id
