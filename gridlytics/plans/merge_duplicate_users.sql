WITH keyed AS (
  SELECT id, balance, trim(regexp_replace(trim(phone), '^\+86', '')) AS k FROM app_users
), mapped AS (
  SELECT id, balance, min(id) OVER (PARTITION BY k) AS survivor FROM keyed
), o AS (
  SELECT m.survivor, count(*) AS n FROM charge_orders f JOIN mapped m ON m.id = f.user_id GROUP BY 1
), r AS (
  SELECT m.survivor, count(*) AS n FROM reservations f JOIN mapped m ON m.id = f.user_id GROUP BY 1
), w AS (
  SELECT m.survivor, count(*) AS n FROM wallet_events f JOIN mapped m ON m.id = f.user_id GROUP BY 1
), s AS (
  SELECT survivor, count(*) AS merged_ids, sum(balance) AS balance FROM mapped GROUP BY survivor
)
SELECT s.survivor AS id, s.merged_ids, s.balance,
       coalesce(o.n, 0) AS orders, coalesce(r.n, 0) AS reservations, coalesce(w.n, 0) AS wallet_events
FROM s LEFT JOIN o USING (survivor) LEFT JOIN r USING (survivor) LEFT JOIN w USING (survivor)
