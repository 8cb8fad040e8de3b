-- Mean leaver rate per attribute and category against the overall rate (measured to today).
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
),
long AS (
  SELECT 'gender' AS attribute, gender AS category, terminated FROM features
  UNION ALL SELECT 'time_type', time_type, terminated FROM features
  UNION ALL SELECT 'employee_type', employee_type, terminated FROM features
  UNION ALL SELECT 'pay_group', pay_group, terminated FROM features
  UNION ALL SELECT 'job_functions', job_functions, terminated FROM features
  UNION ALL SELECT 'promoted', CAST(promoted AS VARCHAR), terminated FROM features
)
SELECT attribute, category, count(*) AS n, avg(terminated) AS mean_target,
       avg(terminated) - (SELECT avg(terminated) FROM features) AS effect,
       sign(avg(terminated) - (SELECT avg(terminated) FROM features))::INTEGER AS sign
FROM long WHERE category IS NOT NULL GROUP BY attribute, category
