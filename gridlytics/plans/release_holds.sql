WITH r AS (
  SELECT user_id, sum(greatest(coalesce(freeze_amount, 0) - coalesce(amount, 0), 0)) AS returned
  FROM charge_orders WHERE status IN (0, 2) GROUP BY user_id
)
SELECT u.id, coalesce(r.returned, 0) AS returned, greatest(u.balance + coalesce(r.returned, 0), 0) AS new_balance
FROM app_users u LEFT JOIN r ON r.user_id = u.id
