WITH per AS (
  SELECT hour(start_time) AS hour, sum(energy) / 14 AS a FROM charge_orders
  WHERE status = 1 AND start_time >= TIMESTAMP '2025-05-18 00:00:00' AND start_time < TIMESTAMP '2025-06-01 00:00:00'
  GROUP BY 1
), base AS (
  SELECT h.hour, coalesce(p.a, 0.0) * 1.15 *
         CASE WHEN h.hour BETWEEN 7 AND 9 THEN 1.10 WHEN h.hour BETWEEN 17 AND 20 THEN 1.20 WHEN h.hour BETWEEN 0 AND 5 THEN 0.50 ELSE 1.0 END AS v
  FROM (SELECT unnest(range(24)) AS hour) h LEFT JOIN per p USING (hour)
), ring AS (
  SELECT hour, v FROM base UNION ALL SELECT 24, v FROM base WHERE hour = 0
), smooth AS (
  SELECT hour, avg(v) OVER (ORDER BY hour ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS e FROM ring
)
SELECT CAST(hour AS INT) AS hour, e AS energy_kwh FROM smooth WHERE hour < 24
