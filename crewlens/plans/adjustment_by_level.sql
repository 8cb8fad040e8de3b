-- Mean pay adjustment per performance level and per potential level.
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
levels AS (
  SELECT 'performance' AS dimension, performance::VARCHAR AS level, * FROM cohort
  UNION ALL SELECT 'potential', potential::VARCHAR, * FROM cohort
)
SELECT dimension, level, count(*) AS n, avg(adjustment_diff * 100) AS mean_adjustment_pct
FROM levels WHERE level IS NOT NULL GROUP BY dimension, level
