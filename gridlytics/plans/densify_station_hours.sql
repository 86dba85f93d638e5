WITH v AS (
  SELECT session_id, station_id, CAST(kwh_total AS DOUBLE) AS kwh,
         CAST(epoch(created) AS BIGINT) AS s,
         CAST(epoch(created) AS BIGINT) + least(round(charge_time_hrs * 3600.0, 6), CAST(epoch(ended) - epoch(created) AS DOUBLE)) AS e
  FROM charge_sessions
  WHERE created IS NOT NULL AND ended IS NOT NULL AND charge_time_hrs IS NOT NULL AND charge_time_hrs > 0
    AND ended > created AND kwh_total IS NOT NULL
), b AS (
  SELECT v.*, unnest(generate_series((s // 3600) * 3600, CAST(ceil(e / 3600.0) AS BIGINT) * 3600 - 3600, 3600)) AS bucket
  FROM v WHERE e > s
), act AS (
  SELECT station_id, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(bucket) AS event_hour,
         sum(kwh * (least(e, bucket + 3600) - greatest(s, bucket)) / (e - s)) AS load_kwh,
         count(DISTINCT session_id) AS active_sessions
  FROM b GROUP BY station_id, bucket
)
, mb AS (
  SELECT station_id, date_trunc('month', event_hour) AS m, min(event_hour) AS lo, max(event_hour) AS hi FROM act GROUP BY 1, 2
), g AS (
  SELECT station_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS event_hour FROM mb
)
SELECT g.station_id, g.event_hour, coalesce(a.load_kwh, 0.0) AS load_kwh, a.load_kwh IS NULL AS filled
FROM g LEFT JOIN act a ON g.station_id IS NOT DISTINCT FROM a.station_id AND g.event_hour = a.event_hour
