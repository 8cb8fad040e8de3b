-- Department codes of each employee's latest work day in the report week.
WITH r AS (SELECT max(report_effective_date) AS d FROM headcount),
parts AS (
  SELECT t.emple_id, t.appl_dt, string_split(t.bus_strc_path_desc, '/') AS p
  FROM timecards t, r
  WHERE t.appl_dt BETWEEN r.d - 6 AND r.d
),
coded AS (
  SELECT emple_id, appl_dt,
         CASE WHEN len(p) >= 2 AND regexp_matches(substr(p[len(p) - 1], 1, 1), '^[0-9]$')
              THEN CAST(substr(p[len(p) - 1], 1, 1) AS INTEGER) END AS category
  FROM parts
),
latest AS (SELECT emple_id, max(appl_dt) AS appl_dt FROM coded GROUP BY emple_id)
SELECT DISTINCT c.emple_id, c.appl_dt, c.category
FROM coded c JOIN latest l ON c.emple_id = l.emple_id AND c.appl_dt = l.appl_dt
