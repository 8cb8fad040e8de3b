-- IV, Gini and KS of the fixed bins of the four numeric drivers (measured to today).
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
  SELECT 'age' AS feature, CASE WHEN age >= 0 AND age < 25 THEN ' <25' WHEN age >= 25 AND age < 35 THEN '25 - 35' WHEN age >= 35 AND age < 50 THEN '35 - 50' WHEN age >= 50 AND age < 58 THEN '50 - 58' WHEN age >= 58 AND age < 100 THEN '>58' END AS level, CASE WHEN age >= 0 AND age < 25 THEN 0 WHEN age >= 25 AND age < 35 THEN 1 WHEN age >= 35 AND age < 50 THEN 2 WHEN age >= 50 AND age < 58 THEN 3 WHEN age >= 58 AND age < 100 THEN 4 END AS ord, terminated FROM features
  UNION ALL SELECT 'tenure', CASE WHEN tenure >= 0 AND tenure < 0.5 THEN ' <0.5' WHEN tenure >= 0.5 AND tenure < 2.5 THEN '0.5 - 2.5' WHEN tenure >= 2.5 AND tenure < 6.5 THEN '2.5 - 6.5' WHEN tenure >= 6.5 AND tenure < 10.5 THEN '6.5 - 10.5' WHEN tenure >= 10.5 AND tenure < 65 THEN '>10.5' END, CASE WHEN tenure >= 0 AND tenure < 0.5 THEN 0 WHEN tenure >= 0.5 AND tenure < 2.5 THEN 1 WHEN tenure >= 2.5 AND tenure < 6.5 THEN 2 WHEN tenure >= 6.5 AND tenure < 10.5 THEN 3 WHEN tenure >= 10.5 AND tenure < 65 THEN 4 END, terminated FROM features
  UNION ALL SELECT 'total_base_pay_amount', CASE WHEN total_base_pay_amount >= 0 AND total_base_pay_amount < 16 THEN ' <16' WHEN total_base_pay_amount >= 16 AND total_base_pay_amount < 18.2 THEN '16 - 18.2' WHEN total_base_pay_amount >= 18.2 AND total_base_pay_amount < 22.4 THEN '18.2 - 22.4' WHEN total_base_pay_amount >= 22.4 AND total_base_pay_amount < 24.8 THEN '22.4 - 24.8' WHEN total_base_pay_amount >= 24.8 AND total_base_pay_amount < 26 THEN '24.8 - 26' WHEN total_base_pay_amount >= 26 AND total_base_pay_amount < 40 THEN '>26' END, CASE WHEN total_base_pay_amount >= 0 AND total_base_pay_amount < 16 THEN 0 WHEN total_base_pay_amount >= 16 AND total_base_pay_amount < 18.2 THEN 1 WHEN total_base_pay_amount >= 18.2 AND total_base_pay_amount < 22.4 THEN 2 WHEN total_base_pay_amount >= 22.4 AND total_base_pay_amount < 24.8 THEN 3 WHEN total_base_pay_amount >= 24.8 AND total_base_pay_amount < 26 THEN 4 WHEN total_base_pay_amount >= 26 AND total_base_pay_amount < 40 THEN 5 END, terminated FROM features
  UNION ALL SELECT 'scheduled_weekly_hours', CASE WHEN scheduled_weekly_hours >= 0 AND scheduled_weekly_hours < 22 THEN ' <22' WHEN scheduled_weekly_hours >= 22 AND scheduled_weekly_hours < 38 THEN '22 - 38' WHEN scheduled_weekly_hours >= 38 AND scheduled_weekly_hours < 50 THEN '>38' END, CASE WHEN scheduled_weekly_hours >= 0 AND scheduled_weekly_hours < 22 THEN 0 WHEN scheduled_weekly_hours >= 22 AND scheduled_weekly_hours < 38 THEN 1 WHEN scheduled_weekly_hours >= 38 AND scheduled_weekly_hours < 50 THEN 2 END, terminated FROM features
),
bins AS (SELECT feature, level, ord, count(*) AS n, sum(terminated) AS e, count(*) - sum(terminated) AS m
         FROM long WHERE level IS NOT NULL GROUP BY ALL),
bb AS (SELECT *, sum(e) OVER (PARTITION BY feature) AS tot_e, sum(m) OVER (PARTITION BY feature) AS tot_m, e / n AS rate FROM bins),
withks AS (SELECT *, CASE WHEN e > 0 AND m > 0 THEN (m / tot_m - e / tot_e) * ln((m / tot_m) / (e / tot_e)) END AS iv_part,
                   abs(sum(e) OVER (PARTITION BY feature ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / tot_e
                       - sum(m) OVER (PARTITION BY feature ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / tot_m) AS ks_gap
            FROM bb),
rates AS (SELECT feature, rate, sum(e) AS er, sum(m) AS mr, any_value(tot_e) AS tot_e, any_value(tot_m) AS tot_m FROM bb GROUP BY feature, rate),
rates2 AS (SELECT *, coalesce(sum(mr) OVER (PARTITION BY feature ORDER BY rate ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS m_below FROM rates)
SELECT s.feature,
       CASE WHEN s.tot_e > 0 AND s.tot_m > 0 THEN s.iv END AS iv,
       CASE WHEN s.tot_e > 0 AND s.tot_m > 0 THEN 2 * a.auc - 1 END AS gini,
       CASE WHEN s.tot_e > 0 AND s.tot_m > 0 THEN s.ks END AS ks
FROM (SELECT feature, sum(iv_part) AS iv, max(ks_gap) AS ks, any_value(tot_e) AS tot_e, any_value(tot_m) AS tot_m FROM withks GROUP BY feature) s
JOIN (SELECT feature, sum(er / tot_e * (m_below + 0.5 * mr) / tot_m) AS auc FROM rates2 GROUP BY feature) a USING (feature)
