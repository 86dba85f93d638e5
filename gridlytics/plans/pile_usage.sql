SELECT p.id AS pile_id,
       coalesce(count(o.id) FILTER (WHERE o.status IN (1, 4)), 0) AS sessions,
       coalesce(sum(o.sim_minutes) FILTER (WHERE o.status IN (1, 4)), 0) AS minutes,
       (p.status = 1 AND coalesce(count(o.id) FILTER (WHERE o.status = 0), 0) = 0) AS stale_busy
FROM piles p LEFT JOIN charge_orders o ON o.pile_id = p.id
GROUP BY p.id, p.status
