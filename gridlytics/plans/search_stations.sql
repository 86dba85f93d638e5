WITH idle AS (
  SELECT station_id, count(*) AS idle_piles FROM piles WHERE status = 0 GROUP BY station_id
)
SELECT s.station_id, i.idle_piles, s.price,
       row_number() OVER (ORDER BY i.idle_piles DESC, s.price, s.station_id) AS rank
FROM stations s JOIN idle i USING (station_id)
WHERE contains(lower(s.station_name), 'hub') OR contains(lower(s.address), 'hub')
