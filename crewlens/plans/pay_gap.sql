-- Women's pay against men's per management board. The adjusted gap fits log pay after taking
-- each grade and performance cell's means out of both pay and the women indicator.
WITH master AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id_win
      ORDER BY hire_date DESC NULLS LAST, id_win ASC NULLS FIRST, hire_date ASC NULLS FIRST, original_hire_date ASC NULLS FIRST, date_of_birth ASC NULLS FIRST, termination_date ASC NULLS FIRST, effective_date_current_position ASC NULLS FIRST, benefits_service_date ASC NULLS FIRST, comp_most_recent_change_date ASC NULLS FIRST, first_day_of_leave ASC NULLS FIRST, company_service_date ASC NULLS FIRST, job_profile_start_date ASC NULLS FIRST, total_base_pay_amount ASC NULLS FIRST, scheduled_weekly_hours ASC NULLS FIRST, time_in_position ASC NULLS FIRST, yrs_of_service_dec31 ASC NULLS FIRST, terminated ASC NULLS FIRST, termination_category ASC NULLS FIRST, gender ASC NULLS FIRST, time_type ASC NULLS FIRST, employee_type ASC NULLS FIRST, pay_group ASC NULLS FIRST, meal_flag ASC NULLS FIRST, on_leave ASC NULLS FIRST, supervisory_org_subtype ASC NULLS FIRST, job_functions ASC NULLS FIRST, compensation_plan ASC NULLS FIRST
    ) AS rn
    FROM people
  ) WHERE rn = 1
),
rows AS (
  SELECT p.management_board AS board, p.grade, p.performance, ln(p.current_annualized_rate) AS y,
         CASE WHEN m.gender = 'Female' THEN 1.0 ELSE 0.0 END AS w
  FROM pay_review_prior p JOIN master m ON m.id_win = p.employee_id
  WHERE p.management_board IS NOT NULL AND isfinite(p.current_annualized_rate) AND p.current_annualized_rate > 0
    AND m.gender IN ('Female', 'Male')
),
centred AS (
  SELECT *, y - avg(y) OVER cell AS yc, w - avg(w) OVER cell AS wc
  FROM rows WINDOW cell AS (PARTITION BY board, grade, performance)
)
SELECT board AS management_board, count(*) FILTER (WHERE w = 1) AS n_women, count(*) FILTER (WHERE w = 0) AS n_men,
       100 * (exp(avg(y) FILTER (WHERE w = 1) - avg(y) FILTER (WHERE w = 0)) - 1) AS raw_gap,
       CASE WHEN sum(wc * wc) > 1e-9 THEN 100 * (exp(sum(wc * yc) / sum(wc * wc)) - 1) END AS adjusted_gap
FROM centred GROUP BY board
