WITH v AS (
  SELECT u.id AS user_id, t.pos, upper(trim(t.v.plate_number)) AS plate, upper(trim(t.v.energy_type)) AS et,
         t.v.battery_capacity AS cap, t.v.is_default AS dflt, t.v.create_time AS ct
  FROM app_users u, unnest(u.vehicles) WITH ORDINALITY AS t(v, pos)
), f AS (
  SELECT *, coalesce(length(plate) BETWEEN 2 AND 10 AND et IN ('BEV', 'PHEV') AND cap BETWEEN 1 AND 300, false) AS valid FROM v
), k AS (
  SELECT *, valid AND row_number() OVER (PARTITION BY user_id, plate, valid ORDER BY ct DESC NULLS LAST, pos DESC) = 1 AS kept FROM f
)
SELECT user_id, plate, valid, kept,
       kept AND row_number() OVER (PARTITION BY user_id, kept ORDER BY coalesce(dflt = 1, false) DESC, ct DESC NULLS LAST, pos DESC) = 1 AS is_default
FROM k
