WITH ses AS (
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
), splits AS (
  SELECT session_id, user_id, created, CAST(kwh_total AS DOUBLE) AS kwh,
         (isodow(created) - 1) * 24 + hour(created) AS slot,
         CASE row_number() OVER (PARTITION BY user_id ORDER BY created DESC, session_id DESC)
              WHEN 1 THEN 'test' WHEN 2 THEN 'validation' ELSE 'train' END AS split
  FROM ses
), train AS (SELECT * FROM splits WHERE split = 'train')
SELECT user_id, slot, count(*) AS visits, avg(kwh) AS mean_kwh, max(created) AS last_seen,
       ln(1 + count(*))
       + 1.5 * avg(exp(-greatest(0.0, (epoch(TIMESTAMP '2025-05-05 00:00:00') - epoch(created)) / 86400.0) / 90.0))
       + 0.75 * ln(1 + count(*) FILTER (WHERE created >= TIMESTAMP '2025-04-05 00:00:00' AND created < TIMESTAMP '2025-05-05 00:00:00')) AS rating
FROM train GROUP BY user_id, slot
