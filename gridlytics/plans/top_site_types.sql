WITH ok AS (
  SELECT * FROM charge_sessions WHERE created < ended AND kwh_total > 0
), valid AS (
  SELECT * FROM ok WHERE session_id IN (SELECT session_id FROM ok GROUP BY session_id HAVING count(*) = 1)
), d AS (
  SELECT max(CAST(created AS DATE)) - 1 AS day FROM valid
), per AS (
  SELECT coalesce(CAST(s.facility_type AS VARCHAR), 'unknown') AS site_type, count(*) AS sessions,
         sum(CAST(v.kwh_total AS DOUBLE)) AS energy_kwh
  FROM valid v LEFT JOIN stations s USING (station_id)
  WHERE CAST(v.created AS DATE) = (SELECT day FROM d)
  GROUP BY 1
)
SELECT site_type, sessions, energy_kwh FROM per
QUALIFY row_number() OVER (ORDER BY energy_kwh DESC, site_type) <= 10
