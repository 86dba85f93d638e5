WITH q AS (
  SELECT * FROM reservations WHERE type = 0 AND status IN (0, 1)
), len AS (
  SELECT pile_id, count(*) FILTER (WHERE status = 0) AS queue_length FROM q GROUP BY pile_id
)
SELECT q.id AS reservation_id, q.pile_id,
       CASE WHEN q.status = 0
            THEN row_number() OVER (PARTITION BY q.pile_id, q.status ORDER BY q.create_time, q.id)
            ELSE 0 END AS position,
       l.queue_length, l.queue_length > 10 AS over_cap
FROM q JOIN len l USING (pile_id)
