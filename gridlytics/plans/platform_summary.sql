SELECT
  (SELECT count(*) FROM app_users) AS users,
  (SELECT count(*) FROM app_users WHERE status = 1) AS frozen_users,
  (SELECT sum(balance) FROM app_users) AS total_balance,
  (SELECT avg(price) FROM stations) AS mean_price,
  (SELECT count(*) FROM charge_orders WHERE status = 0) AS active_orders,
  (SELECT count(*) FROM charge_orders WHERE status = 1) AS finished_orders,
  (SELECT sum(energy) FROM charge_orders WHERE status = 1) AS finished_energy
