-- Each employee's greatest work date over all timecards and every code punched on it.
WITH coded AS (
  SELECT emple_id, appl_dt,
         CASE WHEN len(p) >= 2 AND regexp_matches(substr(p[len(p) - 1], 1, 1), '^[0-9]$')
              THEN CAST(substr(p[len(p) - 1], 1, 1) AS INTEGER) END AS category
  FROM (SELECT emple_id, appl_dt, string_split(bus_strc_path_desc, '/') AS p FROM timecards)
)
SELECT DISTINCT c.emple_id, c.appl_dt, c.category
FROM coded c JOIN (SELECT emple_id, max(appl_dt) AS m FROM coded GROUP BY emple_id) l
  ON c.emple_id = l.emple_id AND c.appl_dt = l.m
