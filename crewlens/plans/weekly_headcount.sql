-- Weekly distribution-centre report for the latest snapshot; tenure measured to today.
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
latest AS (
  SELECT DISTINCT c.emple_id, c.category
  FROM coded c JOIN (SELECT emple_id, max(appl_dt) AS m FROM coded GROUP BY emple_id) l
    ON c.emple_id = l.emple_id AND c.appl_dt = l.m
),
staff AS (
  SELECT h.* FROM headcount h, r
  WHERE h.report_effective_date = r.d
    AND lower(h.cch_level_03) = 'distribution center'
    AND lower(h.active_status) = 'yes'
    AND h.store_support_colleague IS NULL
)
SELECT DISTINCT
  c.yr_num::INTEGER AS year, c.wk_of_yr_num::INTEGER AS week,
  s.cost_center_id, s.time_type,
  coalesce(regexp_replace(replace(s.work_shift, '(Canada)', ''), '^\s+|\s+$', '', 'g'), 'Not applicable') AS shift_type,
  CASE WHEN l.category IS NULL THEN 'Not applicable'
       WHEN l.category = 1 THEN 'Grocery'
       WHEN l.category = 3 THEN 'Repack'
       WHEN l.category = 4 THEN 'Frozen'
       ELSE 'Perishable' END AS category,
  CASE WHEN lower(s.gender) <> 'b) man/boy' THEN 'yes' ELSE 'no' END AS gfw,
  CASE WHEN current_date - s.hire_date <= 90 THEN 'yes' ELSE 'no' END AS three_months,
  CASE WHEN current_date - s.hire_date <= 365 THEN 'yes' ELSE 'no' END AS first_year,
  s.employee_id, s.on_leave, s.hire_date, s.pay_rate_type, s.job_category
FROM staff s
CROSS JOIN r
LEFT JOIN latest l ON s.employee_id = l.emple_id
LEFT JOIN fiscal_calendar c ON c.cal_dt = r.d
