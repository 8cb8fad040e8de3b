-- Model inputs of each cohort row as fixed 0/1 indicators (15 levels, none dropped).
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
banded AS (
  SELECT employee_id, CASE WHEN final_market_ratio > -100 AND final_market_ratio <= 80 THEN '<=80' WHEN final_market_ratio > 80 AND final_market_ratio <= 95 THEN '80-95' WHEN final_market_ratio > 95 AND final_market_ratio <= 130 THEN '95-130' WHEN final_market_ratio > 130 AND final_market_ratio <= 1000 THEN '>130' END AS market_band, CASE WHEN round(adjustment_diff * 100.0, 6) > -100 AND round(adjustment_diff * 100.0, 6) <= 0.2 THEN '<=0.2' WHEN round(adjustment_diff * 100.0, 6) > 0.2 AND round(adjustment_diff * 100.0, 6) <= 3 THEN '0.2-3' WHEN round(adjustment_diff * 100.0, 6) > 3 AND round(adjustment_diff * 100.0, 6) <= 1000 THEN '>3' END AS adjustment_band, potential, performance, terminated
  FROM cohort
)
SELECT employee_id, market_band, adjustment_band, potential, performance, [CASE WHEN market_band = '<=80' THEN 1 ELSE 0 END, CASE WHEN market_band = '80-95' THEN 1 ELSE 0 END, CASE WHEN market_band = '95-130' THEN 1 ELSE 0 END, CASE WHEN market_band = '>130' THEN 1 ELSE 0 END, CASE WHEN adjustment_band = '<=0.2' THEN 1 ELSE 0 END, CASE WHEN adjustment_band = '0.2-3' THEN 1 ELSE 0 END, CASE WHEN adjustment_band = '>3' THEN 1 ELSE 0 END, CASE WHEN potential = 'High' THEN 1 ELSE 0 END, CASE WHEN potential = 'Low' THEN 1 ELSE 0 END, CASE WHEN potential = 'Medium' THEN 1 ELSE 0 END, CASE WHEN potential = 'Too Early to Rank' THEN 1 ELSE 0 END, CASE WHEN performance = 'Developing Contributor' THEN 1 ELSE 0 END, CASE WHEN performance = 'Exceptional Contributor' THEN 1 ELSE 0 END, CASE WHEN performance = 'Not Performing' THEN 1 ELSE 0 END, CASE WHEN performance = 'Successful Contributor' THEN 1 ELSE 0 END]::INTEGER[] AS encoded, terminated
FROM banded
