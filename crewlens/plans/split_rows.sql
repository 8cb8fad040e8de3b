-- Seeded split of the cohort into train (24%), validation (6%) and test (70%) by employee id (seed 42).
WITH cohort AS (
  SELECT p.employee_id, p.grade, p.management_board, p.performance, p.potential,
         p.current_annualized_rate, p.adjustment_diff, p.received_adjustment::INTEGER AS received_adjustment,
         p.final_eib_annualized_salary, p.market_reference_annualized,
         CASE WHEN p.market_reference_annualized <> 0
              THEN p.final_eib_annualized_salary / p.market_reference_annualized * 100 END AS final_market_ratio,
         CASE WHEN h.terminated = 'Yes' THEN 1 ELSE 0 END AS terminated,
         CASE WHEN p.top_talent_2021 = 'Yes' THEN 1 ELSE 0 END AS top_talent_2021,
         CASE WHEN p.hipo_hiper = 'Yes' THEN 1 ELSE 0 END AS hipo_hiper,
         CASE WHEN p.hot_skill = 'Yes' THEN 1 ELSE 0 END AS hot_skill,
         h.hire_date, h.termination_date, h.termination_category
  FROM pay_review_prior p LEFT JOIN people h ON p.employee_id = h.id_win
  WHERE p.employee_id IS NOT NULL AND h.termination_category IS DISTINCT FROM 'Involuntary'
),
u AS (SELECT employee_id, ('0x' || substr(md5('42:' || employee_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 AS u FROM cohort)
SELECT employee_id, CASE WHEN u < 0.24 THEN 'train' WHEN u < 0.3 THEN 'validation' ELSE 'test' END AS split FROM u
