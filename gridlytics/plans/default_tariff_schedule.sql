WITH bands(period, start_time, end_time, mult) AS (
  VALUES (1, '00:00', '07:00', 0.8), (2, '07:00', '10:00', 1.0), (3, '10:00', '12:00', 1.3),
         (4, '12:00', '17:00', 1.0), (5, '17:00', '21:00', 1.3), (6, '21:00', '23:00', 1.0),
         (7, '23:00', '24:00', 0.8)
)
SELECT s.station_id, b.period, b.start_time, b.end_time, round(s.price * b.mult, 3) AS price, 0.10 AS service_fee
FROM stations s CROSS JOIN bands b
WHERE s.station_id NOT IN (SELECT station_id FROM price_rules)
