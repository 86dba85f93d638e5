WITH rules AS (
  SELECT id, station_id, period, price + service_fee AS unit,
         CASE WHEN regexp_full_match(trim(start_time), '[0-9]{1,2}:[0-9]{2}')
              THEN CAST(split_part(trim(start_time), ':', 1) AS INT) * 60 + CAST(split_part(trim(start_time), ':', 2) AS INT) END AS s,
         CASE WHEN regexp_full_match(trim(end_time), '[0-9]{1,2}:[0-9]{2}')
              THEN CAST(split_part(trim(end_time), ':', 1) AS INT) * 60 + CAST(split_part(trim(end_time), ':', 2) AS INT) END AS e
  FROM price_rules
), o AS (
  SELECT id AS order_id, station_id, hour(start_time) * 60 + minute(start_time) AS m
  FROM charge_orders WHERE start_time IS NOT NULL
), band AS (
  SELECT o.order_id, arg_min(r.unit, CAST(r.period AS BIGINT) * 1000000000 + r.id) AS unit
  FROM o JOIN rules r ON r.station_id = o.station_id AND r.s <= o.m AND o.m < r.e
  GROUP BY o.order_id
), first_rule AS (
  SELECT station_id, arg_min(unit, CAST(coalesce(s, 1073741824) AS BIGINT) * 1000000000 + id) AS unit FROM rules GROUP BY station_id
)
SELECT o.order_id, round(coalesce(b.unit, f.unit, st.price, 1.0), 3) AS unit_price
FROM o LEFT JOIN band b USING (order_id)
LEFT JOIN first_rule f ON f.station_id = o.station_id
LEFT JOIN stations st ON st.station_id = o.station_id
