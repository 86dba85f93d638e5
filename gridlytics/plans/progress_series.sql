WITH r AS (
  SELECT * FROM meter_readings
  QUALIFY row_number() OVER (PARTITION BY order_id, seq ORDER BY reading_time NULLS FIRST, energy_kwh NULLS FIRST, sim_minute NULLS FIRST) = 1
), b AS (
  SELECT r.*, CASE WHEN sim_minute < lag(sim_minute) OVER (PARTITION BY order_id ORDER BY seq, reading_time NULLS FIRST) THEN 1 ELSE 0 END AS back
  FROM r
), runs AS (
  SELECT b.*, 1 + sum(back) OVER (PARTITION BY order_id ORDER BY seq, reading_time NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM b
), c AS (
  SELECT runs.*, sum(energy_kwh) OVER (PARTITION BY order_id, run ORDER BY seq, reading_time NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM runs
)
SELECT order_id, CAST(run AS INT) AS run, sim_minute, cum AS energy_kwh FROM c
QUALIFY row_number() OVER (PARTITION BY order_id, run, sim_minute ORDER BY seq DESC NULLS LAST, reading_time DESC NULLS LAST) = 1
