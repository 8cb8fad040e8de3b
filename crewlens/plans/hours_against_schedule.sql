-- Punched and scheduled hours of active staff per report date and cost centre.
WITH master AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id_win
      ORDER BY hire_date DESC NULLS LAST, id_win ASC NULLS FIRST, hire_date ASC NULLS FIRST, original_hire_date ASC NULLS FIRST, date_of_birth ASC NULLS FIRST, termination_date ASC NULLS FIRST, effective_date_current_position ASC NULLS FIRST, benefits_service_date ASC NULLS FIRST, comp_most_recent_change_date ASC NULLS FIRST, first_day_of_leave ASC NULLS FIRST, company_service_date ASC NULLS FIRST, job_profile_start_date ASC NULLS FIRST, total_base_pay_amount ASC NULLS FIRST, scheduled_weekly_hours ASC NULLS FIRST, time_in_position ASC NULLS FIRST, yrs_of_service_dec31 ASC NULLS FIRST, terminated ASC NULLS FIRST, termination_category ASC NULLS FIRST, gender ASC NULLS FIRST, time_type ASC NULLS FIRST, employee_type ASC NULLS FIRST, pay_group ASC NULLS FIRST, meal_flag ASC NULLS FIRST, on_leave ASC NULLS FIRST, supervisory_org_subtype ASC NULLS FIRST, job_functions ASC NULLS FIRST, compensation_plan ASC NULLS FIRST
    ) AS rn
    FROM people
  ) WHERE rn = 1
),
staff AS (
  SELECT employee_id, report_date, cost_center_id FROM (
    SELECT h.employee_id, h.report_effective_date AS report_date, cost_center_id,
           coalesce(lower(active_status) = 'yes', false) AS active,
           row_number() OVER (PARTITION BY h.employee_id, h.report_effective_date
             ORDER BY cost_center_id NULLS FIRST, job_profile NULLS FIRST, time_type NULLS FIRST, active) AS rn
    FROM headcount h
    JOIN (SELECT employee_id, report_effective_date, max(rec_cre_tms) AS m FROM headcount GROUP BY ALL) l
      ON h.employee_id = l.employee_id AND h.report_effective_date = l.report_effective_date AND h.rec_cre_tms = l.m
  ) WHERE rn = 1 AND active
),
punches AS (SELECT DISTINCT * FROM timecards WHERE paycd_nm IN ('REG', 'OT')),
punched AS (
  SELECT s.employee_id, s.report_date, sum(CASE WHEN hrs_qty IS NULL OR isnan(hrs_qty) THEN 0 ELSE hrs_qty END) AS hours
  FROM staff s JOIN punches p ON p.emple_id = s.employee_id AND p.appl_dt BETWEEN s.report_date - 6 AND s.report_date
  GROUP BY ALL
)
SELECT s.report_date, s.cost_center_id, count(*) AS n_staff, count(p.employee_id) AS n_punched,
       sum(CASE WHEN p.employee_id IS NULL OR m.scheduled_weekly_hours IS NULL OR isnan(m.scheduled_weekly_hours) THEN 0
                ELSE m.scheduled_weekly_hours END) AS scheduled_hours,
       sum(coalesce(p.hours, 0)) AS punched_hours
FROM staff s
LEFT JOIN punched p ON p.employee_id = s.employee_id AND p.report_date = s.report_date
LEFT JOIN master m ON m.id_win = s.employee_id
GROUP BY s.report_date, s.cost_center_id
