-- Hours per fiscal week, department category and pay code, with the part of unknown employees.
WITH punches AS (
  SELECT *, string_split(bus_strc_path_desc, '/') AS p,
         CASE WHEN hrs_qty IS NULL OR isnan(hrs_qty) THEN 0 ELSE hrs_qty END AS hrs
  FROM (SELECT DISTINCT * FROM timecards)
),
coded AS (
  SELECT *, CASE WHEN len(p) >= 2 AND regexp_matches(substr(p[len(p) - 1], 1, 1), '^[0-9]$') THEN substr(p[len(p) - 1], 1, 1) END AS code, emple_id NOT IN (SELECT employee_id FROM headcount) AS unknown FROM punches
)
SELECT c.yr_num::INTEGER AS year, c.wk_of_yr_num::INTEGER AS week,
       CASE WHEN code IS NULL THEN 'Not applicable' WHEN code = '1' THEN 'Grocery' WHEN code = '3' THEN 'Repack'
            WHEN code = '4' THEN 'Frozen' ELSE 'Perishable' END AS category,
       paycd_nm, count(DISTINCT emple_id) AS n_employees, sum(hrs) AS hours,
       sum(CASE WHEN unknown THEN hrs ELSE 0 END) AS unknown_hours
FROM coded LEFT JOIN fiscal_calendar c ON c.cal_dt = appl_dt
GROUP BY ALL
