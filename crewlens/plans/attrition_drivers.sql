-- WoE and IV of the ten candidate attrition drivers on the fixed bins (measured to today).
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
  SELECT 'age' AS feature, CASE WHEN age >= 0 AND age < 25 THEN ' <25' WHEN age >= 25 AND age < 35 THEN '25 - 35' WHEN age >= 35 AND age < 50 THEN '35 - 50' WHEN age >= 50 AND age < 58 THEN '50 - 58' WHEN age >= 58 AND age < 100 THEN '>58' END AS level, terminated FROM features
  UNION ALL SELECT 'tenure', CASE WHEN tenure >= 0 AND tenure < 0.5 THEN ' <0.5' WHEN tenure >= 0.5 AND tenure < 2.5 THEN '0.5 - 2.5' WHEN tenure >= 2.5 AND tenure < 6.5 THEN '2.5 - 6.5' WHEN tenure >= 6.5 AND tenure < 10.5 THEN '6.5 - 10.5' WHEN tenure >= 10.5 AND tenure < 65 THEN '>10.5' END, terminated FROM features
  UNION ALL SELECT 'total_base_pay_amount', CASE WHEN total_base_pay_amount >= 0 AND total_base_pay_amount < 16 THEN ' <16' WHEN total_base_pay_amount >= 16 AND total_base_pay_amount < 18.2 THEN '16 - 18.2' WHEN total_base_pay_amount >= 18.2 AND total_base_pay_amount < 22.4 THEN '18.2 - 22.4' WHEN total_base_pay_amount >= 22.4 AND total_base_pay_amount < 24.8 THEN '22.4 - 24.8' WHEN total_base_pay_amount >= 24.8 AND total_base_pay_amount < 26 THEN '24.8 - 26' WHEN total_base_pay_amount >= 26 AND total_base_pay_amount < 40 THEN '>26' END, terminated FROM features
  UNION ALL SELECT 'scheduled_weekly_hours', CASE WHEN scheduled_weekly_hours >= 0 AND scheduled_weekly_hours < 22 THEN ' <22' WHEN scheduled_weekly_hours >= 22 AND scheduled_weekly_hours < 38 THEN '22 - 38' WHEN scheduled_weekly_hours >= 38 AND scheduled_weekly_hours < 50 THEN '>38' END, terminated FROM features
  UNION ALL SELECT 'job_functions', job_functions, terminated FROM features
  UNION ALL SELECT 'time_type', time_type, terminated FROM features
  UNION ALL SELECT 'employee_type', employee_type, terminated FROM features
  UNION ALL SELECT 'gender', gender, terminated FROM features
  UNION ALL SELECT 'pay_group', CASE WHEN pay_group IN ('Bi-Weekly Hourly', 'Weekly Hourly DC') THEN pay_group END, terminated FROM features
  UNION ALL SELECT 'promoted', CAST(promoted AS VARCHAR), terminated FROM features
)
SELECT feature, level, n, events, non_events, woe, iv_part, sum(iv_part) OVER (PARTITION BY feature) AS feature_iv
FROM (
  SELECT *, (non_events / tot_m - events / tot_e) * woe AS iv_part
  FROM (
    SELECT *, CASE WHEN events > 0 AND non_events > 0 THEN ln((non_events / tot_m) / (events / tot_e)) END AS woe
    FROM (
      SELECT feature, level, count(*) AS n, sum(terminated)::BIGINT AS events, (count(*) - sum(terminated))::BIGINT AS non_events,
             sum(sum(terminated)) OVER (PARTITION BY feature) AS tot_e,
             sum(count(*) - sum(terminated)) OVER (PARTITION BY feature) AS tot_m
      FROM long WHERE level IS NOT NULL GROUP BY feature, level
    )
  )
)
