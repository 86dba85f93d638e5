WITH st AS (
  SELECT s.*, count(*) OVER (PARTITION BY station_id) AS dup FROM stations s
), wx AS (
  SELECT w.*, count(*) OVER (PARTITION BY dt) AS dup FROM weather_days w
), ses AS (
  SELECT s.*, count(*) OVER (PARTITION BY s.session_id) AS dup, d.device_count AS cap, d.facility_type AS typ,
         d.district AS dis, (SELECT count(*) FROM weather_days w WHERE w.dt = CAST(s.created AS DATE)) AS wdays
  FROM charge_sessions s LEFT JOIN stations d ON d.station_id = s.station_id
), snp AS (
  SELECT t.*, count(*) OVER (PARTITION BY t.station_id, t.record_time) AS dup, d.device_count AS cap
  FROM station_snapshots t LEFT JOIN stations d ON d.station_id = t.station_id
), parents AS (
  SELECT session_id, min(created) AS created, min(ended) AS ended FROM charge_sessions GROUP BY session_id HAVING count(*) = 1
), bm AS (
  SELECT b.*, count(*) OVER (PARTITION BY b.session_id, b.record_time) AS dup, p.created, p.ended,
         lag(soc) OVER (PARTITION BY b.session_id ORDER BY b.record_time, b.soc) AS prev_soc,
         lag(b.record_time) OVER (PARTITION BY b.session_id ORDER BY b.record_time, b.soc) AS prev_time
  FROM bms_readings b LEFT JOIN parents p USING (session_id)
), hits AS (
  SELECT 'station' AS t, 1 AS o, 'required' AS r, 'ERROR' AS sev, count(*) AS total,
         count(*) FILTER (WHERE station_id IS NULL OR district IS NULL OR trim(district) = '' OR facility_type IS NULL
           OR station_name IS NULL OR trim(station_name) = '' OR address IS NULL OR trim(address) = ''
           OR device_count IS NULL OR open_time IS NULL OR trim(open_time) = '' OR update_time IS NULL) AS failed FROM st
  UNION ALL SELECT 'station', 2, 'duplicate', 'ERROR', count(*), count(*) FILTER (WHERE dup > 1) FROM st
  UNION ALL SELECT 'station', 3, 'station_domain', 'ERROR', count(*),
         count(*) FILTER (WHERE coalesce(facility_type NOT IN (1, 2, 3, 4) OR device_count <= 0, false)) FROM st
  UNION ALL SELECT 'weather', 1, 'required', 'ERROR', count(*),
         count(*) FILTER (WHERE dt IS NULL OR weekday IS NULL OR holiday IS NULL OR temp_high IS NULL OR temp_low IS NULL
           OR condition IS NULL OR precipitation IS NULL) FROM wx
  UNION ALL SELECT 'weather', 2, 'duplicate', 'ERROR', count(*), count(*) FILTER (WHERE dup > 1) FROM wx
  UNION ALL SELECT 'weather', 3, 'weather_domain', 'ERROR', count(*),
         count(*) FILTER (WHERE coalesce(holiday NOT IN (0, 1) OR condition NOT BETWEEN 0 AND 4 OR temp_high < temp_low
           OR precipitation < 0, false)) FROM wx
  UNION ALL SELECT 'weather', 4, 'weekday', 'WARN', count(*),
         count(*) FILTER (WHERE coalesce(weekday <> isodow(dt) - 1, false)) FROM wx
  UNION ALL SELECT 'session', 1, 'required', 'ERROR', count(*),
         count(*) FILTER (WHERE session_id IS NULL OR kwh_total IS NULL OR charging_fees IS NULL OR created IS NULL
           OR ended IS NULL OR start_hour IS NULL OR end_hour IS NULL OR charge_time_hrs IS NULL OR weekday_text IS NULL
           OR trim(weekday_text) = '' OR platform IS NULL OR trim(platform) = '' OR user_id IS NULL OR station_id IS NULL
           OR district IS NULL OR trim(district) = '' OR manager_vehicle IS NULL OR facility_type IS NULL OR mon IS NULL
           OR tues IS NULL OR wed IS NULL OR thurs IS NULL OR fri IS NULL OR sat IS NULL OR sun IS NULL) FROM ses
  UNION ALL SELECT 'session', 2, 'duplicate', 'ERROR', count(*), count(*) FILTER (WHERE dup > 1) FROM ses
  UNION ALL SELECT 'session', 3, 'foreign_key', 'ERROR', count(*), count(*) FILTER (WHERE cap IS NULL OR wdays = 0) FROM ses
  UNION ALL SELECT 'session', 4, 'session_domain', 'ERROR', count(*),
         count(*) FILTER (WHERE coalesce(ended <= created OR kwh_total < 0 OR charging_fees < 0 OR charge_time_hrs <= 0, false)) FROM ses
  UNION ALL SELECT 'session', 5, 'dimension_mismatch', 'ERROR', count(*),
         count(*) FILTER (WHERE coalesce(facility_type <> typ OR district <> dis, false)) FROM ses
  UNION ALL SELECT 'session', 6, 'duration', 'WARN', count(*),
         count(*) FILTER (WHERE coalesce(abs((epoch(ended) - epoch(created)) / 3600.0 - charge_time_hrs) > 0.02, false)) FROM ses
  UNION ALL SELECT 'session', 7, 'weekday_onehot', 'WARN', count(*),
         count(*) FILTER (WHERE coalesce(mon <> CAST(isodow(created) = 1 AS INT) OR tues <> CAST(isodow(created) = 2 AS INT)
           OR wed <> CAST(isodow(created) = 3 AS INT) OR thurs <> CAST(isodow(created) = 4 AS INT)
           OR fri <> CAST(isodow(created) = 5 AS INT) OR sat <> CAST(isodow(created) = 6 AS INT)
           OR sun <> CAST(isodow(created) = 7 AS INT), false)) FROM ses
  UNION ALL SELECT 'session', 8, 'cross_midnight', 'INFO', count(*),
         count(*) FILTER (WHERE coalesce(CAST(created AS DATE) <> CAST(ended AS DATE), false)) FROM ses
  UNION ALL SELECT 'snapshot', 1, 'required', 'ERROR', count(*),
         count(*) FILTER (WHERE station_id IS NULL OR record_time IS NULL OR in_use IS NULL OR idle IS NULL OR fault IS NULL
           OR charging_power_kw IS NULL OR queue_count IS NULL OR cum_kwh_day IS NULL) FROM snp
  UNION ALL SELECT 'snapshot', 2, 'duplicate', 'ERROR', count(*), count(*) FILTER (WHERE dup > 1) FROM snp
  UNION ALL SELECT 'snapshot', 3, 'foreign_key', 'ERROR', count(*), count(*) FILTER (WHERE cap IS NULL) FROM snp
  UNION ALL SELECT 'snapshot', 4, 'snapshot_domain', 'ERROR', count(*),
         count(*) FILTER (WHERE coalesce(in_use < 0 OR idle < 0 OR fault < 0 OR queue_count < 0 OR charging_power_kw < 0
           OR in_use > cap OR CAST(epoch(record_time) AS BIGINT) % 900 <> 0, false)) FROM snp
  UNION ALL SELECT 'snapshot', 5, 'capacity_conflict', 'WARN', count(*),
         count(*) FILTER (WHERE coalesce(in_use + idle + fault <> cap, false)) FROM snp
  UNION ALL SELECT 'snapshot', 6, 'zero_cumulative', 'INFO', count(*), count(*) FILTER (WHERE coalesce(cum_kwh_day = 0, false)) FROM snp
  UNION ALL SELECT 'bms', 1, 'required', 'ERROR', count(*),
         count(*) FILTER (WHERE session_id IS NULL OR record_time IS NULL OR soc IS NULL OR pack_voltage_v IS NULL
           OR charge_current_a IS NULL OR max_cell_voltage_v IS NULL OR min_cell_voltage_v IS NULL
           OR max_temperature_c IS NULL OR min_temperature_c IS NULL OR available_energy_kw IS NULL
           OR available_capacity_ah IS NULL) FROM bm
  UNION ALL SELECT 'bms', 2, 'duplicate', 'ERROR', count(*), count(*) FILTER (WHERE dup > 1) FROM bm
  UNION ALL SELECT 'bms', 3, 'foreign_key', 'ERROR', count(*), count(*) FILTER (WHERE created IS NULL) FROM bm
  UNION ALL SELECT 'bms', 4, 'bms_range', 'ERROR', count(*),
         count(*) FILTER (WHERE coalesce(NOT (soc BETWEEN 0 AND 100) OR max_cell_voltage_v < min_cell_voltage_v
           OR max_temperature_c < min_temperature_c OR record_time < created OR record_time > ended, false)) FROM bm
  UNION ALL SELECT 'bms', 5, 'soc_decrease', 'WARN', count(*),
         count(*) FILTER (WHERE coalesce(soc < prev_soc AND record_time <> prev_time, false)) FROM bm
  UNION ALL SELECT 'bms', 6, 'negative_current', 'INFO', count(*), count(*) FILTER (WHERE coalesce(charge_current_a < 0, false)) FROM bm
), report AS (
  SELECT t AS table_name, r AS rule_id, sev AS severity, total AS total_rows, failed AS failed_rows,
         failed / total AS failure_rate
  FROM hits
)
, dims(rule_id, dimension) AS (
  VALUES ('required', 'completeness'), ('duplicate', 'uniqueness'), ('station_domain', 'validity'),
         ('weather_domain', 'validity'), ('session_domain', 'validity'), ('snapshot_domain', 'validity'),
         ('bms_range', 'validity'), ('foreign_key', 'validity'), ('dimension_mismatch', 'consistency'),
         ('weekday', 'consistency'), ('weekday_onehot', 'consistency'), ('duration', 'consistency'),
         ('capacity_conflict', 'consistency'), ('soc_decrease', 'time_order'), ('cross_midnight', 'time_order')
), names(dimension) AS (
  VALUES ('completeness'), ('uniqueness'), ('validity'), ('consistency'), ('time_order'), ('traceability')
), worst AS (
  SELECT d.dimension, max(r.failure_rate) AS w FROM report r JOIN dims d USING (rule_id) GROUP BY d.dimension
)
SELECT n.dimension, CASE WHEN n.dimension = 'traceability' THEN 100.0 ELSE 100.0 * (1 - coalesce(w.w, 0.0)) END AS score
FROM names n LEFT JOIN worst w USING (dimension)
