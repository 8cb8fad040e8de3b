-- Day gaps between related HR dates over de-duplicated employees.
WITH deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id_win
      ORDER BY hire_date DESC NULLS LAST, id_win ASC NULLS FIRST, hire_date ASC NULLS FIRST, original_hire_date ASC NULLS FIRST, date_of_birth ASC NULLS FIRST, termination_date ASC NULLS FIRST, effective_date_current_position ASC NULLS FIRST, benefits_service_date ASC NULLS FIRST, comp_most_recent_change_date ASC NULLS FIRST, first_day_of_leave ASC NULLS FIRST, company_service_date ASC NULLS FIRST, job_profile_start_date ASC NULLS FIRST, total_base_pay_amount ASC NULLS FIRST, scheduled_weekly_hours ASC NULLS FIRST, time_in_position ASC NULLS FIRST, yrs_of_service_dec31 ASC NULLS FIRST, terminated ASC NULLS FIRST, termination_category ASC NULLS FIRST, gender ASC NULLS FIRST, time_type ASC NULLS FIRST, employee_type ASC NULLS FIRST, pay_group ASC NULLS FIRST, meal_flag ASC NULLS FIRST, on_leave ASC NULLS FIRST, supervisory_org_subtype ASC NULLS FIRST, job_functions ASC NULLS FIRST, compensation_plan ASC NULLS FIRST
    ) AS rn
    FROM people
  ) WHERE rn = 1
)
SELECT 'benefits_service_date' AS date_column, 'original_hire_date' AS base_column, count((benefits_service_date - original_hire_date)) AS n, avg((benefits_service_date - original_hire_date)) AS mean, stddev_samp((benefits_service_date - original_hire_date)) AS std, min((benefits_service_date - original_hire_date))::DOUBLE AS min_days, quantile_cont((benefits_service_date - original_hire_date), 0.25) AS p25, quantile_cont((benefits_service_date - original_hire_date), 0.5) AS p50, quantile_cont((benefits_service_date - original_hire_date), 0.75) AS p75, max((benefits_service_date - original_hire_date))::DOUBLE AS max_days FROM deduped
UNION ALL SELECT 'comp_most_recent_change_date' AS date_column, 'termination_date' AS base_column, count((comp_most_recent_change_date - termination_date)) AS n, avg((comp_most_recent_change_date - termination_date)) AS mean, stddev_samp((comp_most_recent_change_date - termination_date)) AS std, min((comp_most_recent_change_date - termination_date))::DOUBLE AS min_days, quantile_cont((comp_most_recent_change_date - termination_date), 0.25) AS p25, quantile_cont((comp_most_recent_change_date - termination_date), 0.5) AS p50, quantile_cont((comp_most_recent_change_date - termination_date), 0.75) AS p75, max((comp_most_recent_change_date - termination_date))::DOUBLE AS max_days FROM deduped
UNION ALL SELECT 'first_day_of_leave' AS date_column, 'termination_date' AS base_column, count((first_day_of_leave - termination_date)) AS n, avg((first_day_of_leave - termination_date)) AS mean, stddev_samp((first_day_of_leave - termination_date)) AS std, min((first_day_of_leave - termination_date))::DOUBLE AS min_days, quantile_cont((first_day_of_leave - termination_date), 0.25) AS p25, quantile_cont((first_day_of_leave - termination_date), 0.5) AS p50, quantile_cont((first_day_of_leave - termination_date), 0.75) AS p75, max((first_day_of_leave - termination_date))::DOUBLE AS max_days FROM deduped
UNION ALL SELECT 'job_profile_start_date' AS date_column, 'original_hire_date' AS base_column, count((job_profile_start_date - original_hire_date)) AS n, avg((job_profile_start_date - original_hire_date)) AS mean, stddev_samp((job_profile_start_date - original_hire_date)) AS std, min((job_profile_start_date - original_hire_date))::DOUBLE AS min_days, quantile_cont((job_profile_start_date - original_hire_date), 0.25) AS p25, quantile_cont((job_profile_start_date - original_hire_date), 0.5) AS p50, quantile_cont((job_profile_start_date - original_hire_date), 0.75) AS p75, max((job_profile_start_date - original_hire_date))::DOUBLE AS max_days FROM deduped
