SELECT p.id AS pile_id, p.station_id, p.status,
       CASE WHEN contains(lower(s.station_name), '11') OR coalesce(contains(lower(s.address), '11'), false) THEN 'station' ELSE 'code' END AS matched
FROM piles p JOIN stations s ON s.station_id = p.station_id
WHERE contains(lower(s.station_name), '11') OR contains(lower(s.address), '11') OR contains(lower(p.code), '11')
