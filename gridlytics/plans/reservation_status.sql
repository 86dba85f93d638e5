WITH r AS (
  SELECT *, CAST(reserve_date AS TIMESTAMP) + to_minutes(CAST(split_part(reserve_start, ':', 1) AS INT) * 60 + CAST(split_part(reserve_start, ':', 2) AS INT)) AS s,
            CAST(reserve_date AS TIMESTAMP) + to_minutes(CAST(split_part(reserve_end, ':', 1) AS INT) * 60 + CAST(split_part(reserve_end, ':', 2) AS INT)) AS e
  FROM reservations WHERE status IN (0, 1)
), ful AS (
  SELECT DISTINCT r.id FROM r JOIN charge_orders o ON o.user_id = r.user_id AND o.pile_id = r.pile_id
  WHERE o.start_time <= TIMESTAMP '2025-06-01 00:00:00'
    AND ((r.type = 1 AND CAST(o.start_time AS DATE) = r.reserve_date) OR (r.type = 0 AND o.start_time > r.assign_time))
)
SELECT r.id AS reservation_id,
       CASE WHEN r.id IN (SELECT id FROM ful) THEN 'fulfilled'
            WHEN coalesce((r.type = 1 AND TIMESTAMP '2025-06-01 00:00:00' >= r.e + INTERVAL 15 MINUTE)
                 OR (r.type = 0 AND r.status = 1 AND TIMESTAMP '2025-06-01 00:00:00' >= r.expire_time), false) THEN 'expired'
            WHEN coalesce(r.type = 1 AND r.remind_sent = 0 AND TIMESTAMP '2025-06-01 00:00:00' >= r.s - INTERVAL 10 MINUTE
                 AND TIMESTAMP '2025-06-01 00:00:00' < r.s, false) THEN 'remind_due'
            ELSE 'active' END AS state
FROM r
