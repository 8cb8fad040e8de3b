-- Sorted distinct values of the categorical HR columns, NULL shown as 'nan'.
WITH deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id_win
      ORDER BY hire_date DESC NULLS LAST, id_win ASC NULLS FIRST, hire_date ASC NULLS FIRST, original_hire_date ASC NULLS FIRST, date_of_birth ASC NULLS FIRST, termination_date ASC NULLS FIRST, effective_date_current_position ASC NULLS FIRST, benefits_service_date ASC NULLS FIRST, comp_most_recent_change_date ASC NULLS FIRST, first_day_of_leave ASC NULLS FIRST, company_service_date ASC NULLS FIRST, job_profile_start_date ASC NULLS FIRST, total_base_pay_amount ASC NULLS FIRST, scheduled_weekly_hours ASC NULLS FIRST, time_in_position ASC NULLS FIRST, yrs_of_service_dec31 ASC NULLS FIRST, terminated ASC NULLS FIRST, termination_category ASC NULLS FIRST, gender ASC NULLS FIRST, time_type ASC NULLS FIRST, employee_type ASC NULLS FIRST, pay_group ASC NULLS FIRST, meal_flag ASC NULLS FIRST, on_leave ASC NULLS FIRST, supervisory_org_subtype ASC NULLS FIRST, job_functions ASC NULLS FIRST, compensation_plan ASC NULLS FIRST
    ) AS rn
    FROM people
  ) WHERE rn = 1
)
SELECT 'meal_flag' AS column_name, list_sort(list(DISTINCT coalesce(meal_flag, 'nan'))) AS value_list, len(list(DISTINCT coalesce(meal_flag, 'nan')))::INTEGER AS n_values FROM deduped
UNION ALL SELECT 'on_leave' AS column_name, list_sort(list(DISTINCT coalesce(on_leave, 'nan'))) AS value_list, len(list(DISTINCT coalesce(on_leave, 'nan')))::INTEGER AS n_values FROM deduped
UNION ALL SELECT 'supervisory_org_subtype' AS column_name, list_sort(list(DISTINCT coalesce(supervisory_org_subtype, 'nan'))) AS value_list, len(list(DISTINCT coalesce(supervisory_org_subtype, 'nan')))::INTEGER AS n_values FROM deduped
UNION ALL SELECT 'compensation_plan' AS column_name, list_sort(list(DISTINCT coalesce(compensation_plan, 'nan'))) AS value_list, len(list(DISTINCT coalesce(compensation_plan, 'nan')))::INTEGER AS n_values FROM deduped
UNION ALL SELECT 'pay_group' AS column_name, list_sort(list(DISTINCT coalesce(pay_group, 'nan'))) AS value_list, len(list(DISTINCT coalesce(pay_group, 'nan')))::INTEGER AS n_values FROM deduped
UNION ALL SELECT 'gender' AS column_name, list_sort(list(DISTINCT coalesce(gender, 'nan'))) AS value_list, len(list(DISTINCT coalesce(gender, 'nan')))::INTEGER AS n_values FROM deduped
UNION ALL SELECT 'time_type' AS column_name, list_sort(list(DISTINCT coalesce(time_type, 'nan'))) AS value_list, len(list(DISTINCT coalesce(time_type, 'nan')))::INTEGER AS n_values FROM deduped
UNION ALL SELECT 'employee_type' AS column_name, list_sort(list(DISTINCT coalesce(employee_type, 'nan'))) AS value_list, len(list(DISTINCT coalesce(employee_type, 'nan')))::INTEGER AS n_values FROM deduped
UNION ALL SELECT 'terminated' AS column_name, list_sort(list(DISTINCT coalesce(terminated, 'nan'))) AS value_list, len(list(DISTINCT coalesce(terminated, 'nan')))::INTEGER AS n_values FROM deduped
UNION ALL SELECT 'termination_category' AS column_name, list_sort(list(DISTINCT coalesce(termination_category, 'nan'))) AS value_list, len(list(DISTINCT coalesce(termination_category, 'nan')))::INTEGER AS n_values FROM deduped
