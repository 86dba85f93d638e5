SELECT
  coalesce(sum(CASE WHEN CAST(end_time AS DATE) = DATE '2025-05-31' THEN amount END), 0) AS today_revenue,
  coalesce(sum(CASE WHEN end_time >= TIMESTAMP '2025-05-02 00:00:00' AND end_time < TIMESTAMP '2025-06-01 00:00:00' THEN amount END), 0) AS month_revenue,
  coalesce(sum(amount), 0) AS total_revenue
FROM charge_orders
WHERE status = 1 AND end_time IS NOT NULL
