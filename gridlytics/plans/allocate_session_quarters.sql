WITH v AS (
  SELECT session_id, station_id, CAST(kwh_total AS DOUBLE) AS kwh, CAST(charging_fees AS DOUBLE) AS fee,
         CAST(epoch(created) AS BIGINT) AS s, CAST(epoch(ended) AS BIGINT) AS e
  FROM charge_sessions
  WHERE created < ended AND kwh_total IS NOT NULL AND charging_fees IS NOT NULL
), b AS (
  SELECT v.*, unnest(generate_series((s // 900) * 900, ((e - 1) // 900) * 900, 900)) AS bucket FROM v
)
SELECT session_id, station_id, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(bucket) AS bucket_start,
       least(e, bucket + 900) - greatest(s, bucket) AS overlap_seconds,
       kwh * (least(e, bucket + 900) - greatest(s, bucket)) / (e - s) AS allocated_kwh,
       fee * (least(e, bucket + 900) - greatest(s, bucket)) / (e - s) AS allocated_fees
FROM b
