WITH waiting AS (
  SELECT *, row_number() OVER (PARTITION BY pile_id ORDER BY create_time NULLS LAST, id) AS place,
         count(*) OVER (PARTITION BY pile_id) AS n
  FROM reservations WHERE type = 0 AND status = 0
)
SELECT p.id AS pile_id, w.id AS reservation_id, w.user_id, TIMESTAMP '2025-06-01 00:00:30' AS expire_time, w.n - 1 AS still_waiting
FROM piles p JOIN waiting w ON w.pile_id = p.id AND w.place = 1
WHERE p.status = 0 AND p.id NOT IN (
  SELECT pile_id FROM reservations WHERE type = 0 AND status = 1 AND expire_time > TIMESTAMP '2025-06-01 00:00:00')
