-- Headcount and leavers per age band and tenure band (measured to today).
WITH features AS (
WITH f0 AS (
  SELECT id_win, hire_date,
    CAST(round_even((12 * (year(coalesce(termination_date, current_date)) - year(date_of_birth)) + month(coalesce(termination_date, current_date)) - month(date_of_birth)) / 12.0, 0) AS INTEGER) AS age,
    CAST(round_even((12 * (year(coalesce(termination_date, current_date)) - year(hire_date)) + month(coalesce(termination_date, current_date)) - month(hire_date)) / 12.0, 0) AS INTEGER) AS tenure,
    coalesce(effective_date_current_position > original_hire_date, false) AS promoted,
    CASE WHEN terminated = 'Yes' THEN 1 ELSE 0 END AS terminated,
    termination_date, termination_category, gender, time_type, employee_type, pay_group,
    lower(trim(regexp_replace(job_functions, '\s+', ' ', 'g'))) AS job_functions,
    total_base_pay_amount, scheduled_weekly_hours
  FROM people
)
SELECT id_win, age, tenure, promoted, terminated, termination_date, termination_category, gender, time_type, employee_type, pay_group, job_functions, total_base_pay_amount, scheduled_weekly_hours FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id_win
    ORDER BY hire_date DESC NULLS LAST, id_win ASC NULLS FIRST, age ASC NULLS FIRST, tenure ASC NULLS FIRST, promoted ASC NULLS FIRST, terminated ASC NULLS FIRST, termination_date ASC NULLS FIRST, termination_category ASC NULLS FIRST, gender ASC NULLS FIRST, time_type ASC NULLS FIRST, employee_type ASC NULLS FIRST, pay_group ASC NULLS FIRST, job_functions ASC NULLS FIRST, total_base_pay_amount ASC NULLS FIRST, scheduled_weekly_hours ASC NULLS FIRST
  ) AS rn
  FROM f0
) WHERE rn = 1
)
SELECT CASE WHEN age >= 0 AND age < 25 THEN ' <25' WHEN age >= 25 AND age < 35 THEN '25 - 35' WHEN age >= 35 AND age < 50 THEN '35 - 50' WHEN age >= 50 AND age < 58 THEN '50 - 58' WHEN age >= 58 AND age < 100 THEN '>58' END AS age_band, CASE WHEN tenure >= 0 AND tenure < 0.5 THEN ' <0.5' WHEN tenure >= 0.5 AND tenure < 2.5 THEN '0.5 - 2.5' WHEN tenure >= 2.5 AND tenure < 6.5 THEN '2.5 - 6.5' WHEN tenure >= 6.5 AND tenure < 10.5 THEN '6.5 - 10.5' WHEN tenure >= 10.5 AND tenure < 65 THEN '>10.5' END AS tenure_band,
       count(*) AS n, sum(terminated)::BIGINT AS leavers
FROM features GROUP BY 1, 2
