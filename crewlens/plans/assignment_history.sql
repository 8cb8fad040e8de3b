-- Runs of successive report dates on which an employee's state stays the same.
WITH latest AS (
  SELECT h.* FROM headcount h
  JOIN (SELECT employee_id, report_effective_date, max(rec_cre_tms) AS m FROM headcount GROUP BY ALL) l
    ON h.employee_id = l.employee_id AND h.report_effective_date = l.report_effective_date AND h.rec_cre_tms = l.m
),
states AS (
  SELECT employee_id, report_effective_date AS d, cost_center_id, job_profile, time_type,
         coalesce(lower(active_status) = 'yes', false) AS active
  FROM latest
  QUALIFY row_number() OVER (PARTITION BY employee_id, d
    ORDER BY cost_center_id NULLS FIRST, job_profile NULLS FIRST, time_type NULLS FIRST, active) = 1
),
dates AS (SELECT d, row_number() OVER (ORDER BY d) AS no FROM (SELECT DISTINCT report_effective_date AS d FROM headcount)),
marked AS (
  SELECT s.*, no,
    CASE WHEN lag(no) OVER w = no - 1
          AND lag(cost_center_id) OVER w IS NOT DISTINCT FROM cost_center_id
          AND lag(job_profile) OVER w IS NOT DISTINCT FROM job_profile
          AND lag(time_type) OVER w IS NOT DISTINCT FROM time_type
          AND lag(active) OVER w = active THEN 0 ELSE 1 END AS starts
  FROM states s JOIN dates USING (d)
  WINDOW w AS (PARTITION BY employee_id ORDER BY no)
),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY employee_id ORDER BY no) AS run FROM marked)
SELECT employee_id, min(d) AS valid_from, max(d) AS valid_to, count(*) AS n_reports,
       cost_center_id, job_profile, time_type, active, max(d) = (SELECT max(d) FROM dates) AS is_current
FROM runs GROUP BY employee_id, run, cost_center_id, job_profile, time_type, active
