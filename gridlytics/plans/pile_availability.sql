WITH per AS (
  SELECT s.station_id,
         count(p.id) AS total,
         count(*) FILTER (WHERE p.status = 0) AS idle,
         count(*) FILTER (WHERE p.status = 1) AS busy,
         count(*) FILTER (WHERE p.status = 2) AS fault
  FROM stations s LEFT JOIN piles p ON p.station_id = s.station_id
  GROUP BY s.station_id
), both_levels AS (
  SELECT * FROM per
  UNION ALL
  SELECT NULL, sum(total), sum(idle), sum(busy), sum(fault) FROM per
)
SELECT station_id, total, idle, busy, fault,
       CASE WHEN total <> 0 THEN (total - fault) / total END AS online_rate,
       CASE WHEN total - fault <> 0 THEN busy / (total - fault) END AS occupancy
FROM both_levels
