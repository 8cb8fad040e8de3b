-- Employees seen active or punching after their exit, or unknown to the HR master.
WITH master AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id_win
      ORDER BY hire_date DESC NULLS LAST, id_win ASC NULLS FIRST, hire_date ASC NULLS FIRST, original_hire_date ASC NULLS FIRST, date_of_birth ASC NULLS FIRST, termination_date ASC NULLS FIRST, effective_date_current_position ASC NULLS FIRST, benefits_service_date ASC NULLS FIRST, comp_most_recent_change_date ASC NULLS FIRST, first_day_of_leave ASC NULLS FIRST, company_service_date ASC NULLS FIRST, job_profile_start_date ASC NULLS FIRST, total_base_pay_amount ASC NULLS FIRST, scheduled_weekly_hours ASC NULLS FIRST, time_in_position ASC NULLS FIRST, yrs_of_service_dec31 ASC NULLS FIRST, terminated ASC NULLS FIRST, termination_category ASC NULLS FIRST, gender ASC NULLS FIRST, time_type ASC NULLS FIRST, employee_type ASC NULLS FIRST, pay_group ASC NULLS FIRST, meal_flag ASC NULLS FIRST, on_leave ASC NULLS FIRST, supervisory_org_subtype ASC NULLS FIRST, job_functions ASC NULLS FIRST, compensation_plan ASC NULLS FIRST
    ) AS rn
    FROM people
  ) WHERE rn = 1
),
sightings AS (
  SELECT h.employee_id, 'headcount' AS source, h.report_effective_date AS seen FROM headcount h
  JOIN (SELECT employee_id, report_effective_date, max(rec_cre_tms) AS m FROM headcount GROUP BY ALL) l
    ON h.employee_id = l.employee_id AND h.report_effective_date = l.report_effective_date AND h.rec_cre_tms = l.m
  WHERE lower(h.active_status) = 'yes'
  UNION ALL
  SELECT emple_id, 'timecards', appl_dt FROM timecards
),
judged AS (
  SELECT s.*, m.termination_date,
    CASE WHEN m.id_win IS NULL THEN 'not_in_master'
         WHEN m.terminated = 'Yes' AND m.termination_date < s.seen THEN 'after_exit' END AS reason
  FROM sightings s LEFT JOIN master m ON s.employee_id = m.id_win
)
SELECT employee_id, source, reason, count(DISTINCT seen) AS n_dates, min(seen) AS first_date, max(seen) AS last_date,
       any_value(termination_date) AS termination_date
FROM judged WHERE reason IS NOT NULL GROUP BY employee_id, source, reason
