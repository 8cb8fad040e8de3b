-- Values that a load of an employee's report date changed against the load before it.
WITH loads AS (
  SELECT * FROM headcount
  QUALIFY row_number() OVER (PARTITION BY employee_id, report_effective_date, rec_cre_tms
    ORDER BY hire_date NULLS FIRST, employee_type NULLS FIRST, time_type NULLS FIRST, active_status NULLS FIRST, on_leave NULLS FIRST, company NULLS FIRST, job_profile NULLS FIRST, city NULLS FIRST, gender NULLS FIRST, cch_level_03 NULLS FIRST, cch_level_04 NULLS FIRST, store_number NULLS FIRST, cost_center_id NULLS FIRST, cost_center_name NULLS FIRST, cost_center NULLS FIRST, store_support_colleague NULLS FIRST, tenure_category NULLS FIRST, location NULLS FIRST, work_shift NULLS FIRST, pay_rate_type NULLS FIRST, job_category NULLS FIRST) = 1
),
cells AS (
  SELECT employee_id, report_effective_date, rec_cre_tms, 'hire_date' AS column_name, CAST(hire_date AS VARCHAR) AS v FROM loads
  UNION ALL
  SELECT employee_id, report_effective_date, rec_cre_tms, 'employee_type' AS column_name, CAST(employee_type AS VARCHAR) AS v FROM loads
  UNION ALL
  SELECT employee_id, report_effective_date, rec_cre_tms, 'time_type' AS column_name, CAST(time_type AS VARCHAR) AS v FROM loads
  UNION ALL
  SELECT employee_id, report_effective_date, rec_cre_tms, 'active_status' AS column_name, CAST(active_status AS VARCHAR) AS v FROM loads
  UNION ALL
  SELECT employee_id, report_effective_date, rec_cre_tms, 'on_leave' AS column_name, CAST(on_leave AS VARCHAR) AS v FROM loads
  UNION ALL
  SELECT employee_id, report_effective_date, rec_cre_tms, 'company' AS column_name, CAST(company AS VARCHAR) AS v FROM loads
  UNION ALL
  SELECT employee_id, report_effective_date, rec_cre_tms, 'job_profile' AS column_name, CAST(job_profile AS VARCHAR) AS v FROM loads
  UNION ALL
  SELECT employee_id, report_effective_date, rec_cre_tms, 'city' AS column_name, CAST(city AS VARCHAR) AS v FROM loads
  UNION ALL
  SELECT employee_id, report_effective_date, rec_cre_tms, 'gender' AS column_name, CAST(gender AS VARCHAR) AS v FROM loads
  UNION ALL
  SELECT employee_id, report_effective_date, rec_cre_tms, 'cch_level_03' AS column_name, CAST(cch_level_03 AS VARCHAR) AS v FROM loads
  UNION ALL
  SELECT employee_id, report_effective_date, rec_cre_tms, 'cch_level_04' AS column_name, CAST(cch_level_04 AS VARCHAR) AS v FROM loads
  UNION ALL
  SELECT employee_id, report_effective_date, rec_cre_tms, 'store_number' AS column_name, CAST(store_number AS VARCHAR) AS v FROM loads
  UNION ALL
  SELECT employee_id, report_effective_date, rec_cre_tms, 'cost_center_id' AS column_name, CAST(cost_center_id AS VARCHAR) AS v FROM loads
  UNION ALL
  SELECT employee_id, report_effective_date, rec_cre_tms, 'cost_center_name' AS column_name, CAST(cost_center_name AS VARCHAR) AS v FROM loads
  UNION ALL
  SELECT employee_id, report_effective_date, rec_cre_tms, 'cost_center' AS column_name, CAST(cost_center AS VARCHAR) AS v FROM loads
  UNION ALL
  SELECT employee_id, report_effective_date, rec_cre_tms, 'store_support_colleague' AS column_name, CAST(store_support_colleague AS VARCHAR) AS v FROM loads
  UNION ALL
  SELECT employee_id, report_effective_date, rec_cre_tms, 'tenure_category' AS column_name, CAST(tenure_category AS VARCHAR) AS v FROM loads
  UNION ALL
  SELECT employee_id, report_effective_date, rec_cre_tms, 'location' AS column_name, CAST(location AS VARCHAR) AS v FROM loads
  UNION ALL
  SELECT employee_id, report_effective_date, rec_cre_tms, 'work_shift' AS column_name, CAST(work_shift AS VARCHAR) AS v FROM loads
  UNION ALL
  SELECT employee_id, report_effective_date, rec_cre_tms, 'pay_rate_type' AS column_name, CAST(pay_rate_type AS VARCHAR) AS v FROM loads
  UNION ALL
  SELECT employee_id, report_effective_date, rec_cre_tms, 'job_category' AS column_name, CAST(job_category AS VARCHAR) AS v FROM loads
),
pairs AS (
  SELECT *, lag(v) OVER w AS old_value, row_number() OVER w AS load_no
  FROM cells
  WINDOW w AS (PARTITION BY employee_id, report_effective_date, column_name ORDER BY rec_cre_tms)
)
SELECT employee_id, report_effective_date AS report_date, rec_cre_tms AS loaded_at, column_name, old_value, v AS new_value
FROM pairs WHERE load_no > 1 AND v IS DISTINCT FROM old_value
