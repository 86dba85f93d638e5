WITH o AS (
  SELECT o.*, row_number() OVER (PARTITION BY user_id ORDER BY start_time DESC NULLS LAST, id DESC) AS position,
         count(*) OVER (PARTITION BY user_id) AS user_orders,
         CASE WHEN status IN (0, 2)
              THEN row_number() OVER (PARTITION BY user_id, status IN (0, 2) ORDER BY start_time DESC NULLS LAST, id DESC) END AS open_pos
  FROM charge_orders o
)
SELECT o.id AS order_id, o.user_id, trim(p.code) AS pile_code, trim(s.station_name) AS station_name, o.position,
       CAST(ceil(o.position / 20.0) AS INT) AS page, o.user_orders, coalesce(o.open_pos = 1, false) AS latest_open
FROM o LEFT JOIN piles p ON p.id = o.pile_id LEFT JOIN stations s ON s.station_id = o.station_id
