-- Kaplan-Meier estimate of staying, per organisation subtype and month of service.
WITH master AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id_win
      ORDER BY hire_date DESC NULLS LAST, id_win ASC NULLS FIRST, hire_date ASC NULLS FIRST, original_hire_date ASC NULLS FIRST, date_of_birth ASC NULLS FIRST, termination_date ASC NULLS FIRST, effective_date_current_position ASC NULLS FIRST, benefits_service_date ASC NULLS FIRST, comp_most_recent_change_date ASC NULLS FIRST, first_day_of_leave ASC NULLS FIRST, company_service_date ASC NULLS FIRST, job_profile_start_date ASC NULLS FIRST, total_base_pay_amount ASC NULLS FIRST, scheduled_weekly_hours ASC NULLS FIRST, time_in_position ASC NULLS FIRST, yrs_of_service_dec31 ASC NULLS FIRST, terminated ASC NULLS FIRST, termination_category ASC NULLS FIRST, gender ASC NULLS FIRST, time_type ASC NULLS FIRST, employee_type ASC NULLS FIRST, pay_group ASC NULLS FIRST, meal_flag ASC NULLS FIRST, on_leave ASC NULLS FIRST, supervisory_org_subtype ASC NULLS FIRST, job_functions ASC NULLS FIRST, compensation_plan ASC NULLS FIRST
    ) AS rn
    FROM people
  ) WHERE rn = 1
),
spans AS (
  SELECT supervisory_org_subtype, coalesce(terminated = 'Yes', false) AS leaver,
         CASE WHEN leaver THEN termination_date ELSE DATE '2025-02-22' END AS until_day,
         12 * (year(until_day) - year(hire_date)) + month(until_day) - month(hire_date) AS months
  FROM master
  WHERE supervisory_org_subtype IS NOT NULL AND termination_category IS DISTINCT FROM 'Involuntary'
),
known AS (SELECT * FROM spans WHERE months >= 0),
points AS (
  SELECT l.supervisory_org_subtype, l.months, count(*) AS leavers,
         (SELECT count(*) FROM known k WHERE k.supervisory_org_subtype = l.supervisory_org_subtype AND k.months >= l.months) AS at_risk
  FROM known l WHERE leaver GROUP BY ALL
)
SELECT supervisory_org_subtype, months::INTEGER AS months, at_risk, leavers,
       product(1 - leavers / at_risk) OVER (PARTITION BY supervisory_org_subtype ORDER BY months) AS survival
FROM points
