WITH dates AS (
  SELECT DISTINCT reserve_date FROM reservations WHERE reserve_date IS NOT NULL
), slots AS (
  SELECT unnest(generate_series(480, 1290, 30)) AS m
), appts AS (
  SELECT pile_id, reserve_date,
         CAST(split_part(reserve_start, ':', 1) AS INT) * 60 + CAST(split_part(reserve_start, ':', 2) AS INT) AS s,
         CAST(split_part(reserve_end, ':', 1) AS INT) * 60 + CAST(split_part(reserve_end, ':', 2) AS INT) AS e
  FROM reservations WHERE type = 1 AND status IN (0, 1) AND reserve_date IS NOT NULL
)
SELECT p.id AS pile_id, d.reserve_date, lpad(CAST(m // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(m % 60 AS VARCHAR), 2, '0') AS slot,
       EXISTS (SELECT 1 FROM appts a WHERE a.pile_id = p.id AND a.reserve_date = d.reserve_date AND a.s <= m AND m < a.e) AS booked
FROM piles p CROSS JOIN dates d CROSS JOIN slots
