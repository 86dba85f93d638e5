WITH v AS (SELECT * FROM charge_sessions WHERE created < ended AND kwh_total > 0),
per AS (
  SELECT station_id, count(DISTINCT session_id) AS sessions,
         date_diff('day', min(CAST(created AS DATE)), max(CAST(created AS DATE))) AS span_days
  FROM v GROUP BY station_id
), ok AS (SELECT * FROM per WHERE sessions >= 500 AND span_days >= 60),
top AS (SELECT *, row_number() OVER (ORDER BY sessions DESC, station_id) AS series_id FROM ok)
SELECT CAST(series_id AS INT) AS series_id, t.station_id, t.sessions, CAST(t.span_days AS INT) AS span_days,
       CAST(CASE WHEN s.device_count > 0 THEN s.device_count ELSE 1 END AS INT) AS capacity
FROM top t LEFT JOIN stations s USING (station_id) WHERE series_id <= 20
