-- Headcount, leavers and mean adjustment per market-ratio band.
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
)
SELECT CASE WHEN final_market_ratio > -100 AND final_market_ratio <= 80 THEN '<=80'
       WHEN final_market_ratio > 80 AND final_market_ratio <= 95 THEN '80-95'
       WHEN final_market_ratio > 95 AND final_market_ratio <= 130 THEN '95-130'
       WHEN final_market_ratio > 130 AND final_market_ratio <= 1000 THEN '>130' END AS band,
       count(*) AS n, sum(terminated)::BIGINT AS leavers, avg(adjustment_diff) AS mean_adjustment
FROM cohort GROUP BY 1
