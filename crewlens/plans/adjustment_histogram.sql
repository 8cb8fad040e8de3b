-- Ten equal-width bins of the February adjustment in percent.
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
v AS (SELECT adjustment_diff * 100.0 AS v FROM cohort WHERE adjustment_diff IS NOT NULL AND NOT isnan(adjustment_diff)),
r0 AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
                 CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v),
r AS (SELECT lo, hi, (hi - lo) / 10.0 AS w FROM r0),
g AS (SELECT v.v, r.lo, r.w, floor((v.v - r.lo) / r.w) AS b FROM v CROSS JOIN r),
placed AS (
  SELECT least(greatest(CASE WHEN v < lo + b * w THEN b - 1
                             WHEN v >= lo + (b + 1) * w THEN b + 1
                             ELSE b END, 0), 9) AS bin
  FROM g
)
SELECT g.bin::INTEGER AS bin, r.lo + g.bin * r.w AS lower, r.lo + (g.bin + 1) * r.w AS upper,
       (SELECT count(*) FROM placed p WHERE p.bin = g.bin) AS n
FROM range(10) g(bin) CROSS JOIN r
