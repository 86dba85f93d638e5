SELECT CAST(end_time AS DATE) AS dt, count(*) AS orders, sum(amount) AS revenue, sum(energy) AS energy_kwh
FROM charge_orders
WHERE status = 1 AND end_time IS NOT NULL
GROUP BY 1
