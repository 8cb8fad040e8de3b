-- Population stability index of the model's inputs, June against February.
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
),
june AS (
  SELECT CASE WHEN round(market_ratio * 100.0, 6) > -100 AND round(market_ratio * 100.0, 6) <= 80 THEN '<=80' WHEN round(market_ratio * 100.0, 6) > 80 AND round(market_ratio * 100.0, 6) <= 95 THEN '80-95' WHEN round(market_ratio * 100.0, 6) > 95 AND round(market_ratio * 100.0, 6) <= 130 THEN '95-130' WHEN round(market_ratio * 100.0, 6) > 130 AND round(market_ratio * 100.0, 6) <= 1000 THEN '>130' END AS market_band,
         CASE WHEN round(total_pct_adjustment * 100.0, 6) > -100 AND round(total_pct_adjustment * 100.0, 6) <= 0.2 THEN '<=0.2' WHEN round(total_pct_adjustment * 100.0, 6) > 0.2 AND round(total_pct_adjustment * 100.0, 6) <= 3 THEN '0.2-3' WHEN round(total_pct_adjustment * 100.0, 6) > 3 AND round(total_pct_adjustment * 100.0, 6) <= 1000 THEN '>3' END AS adjustment_band,
         CASE potential WHEN 1 THEN 'Too Early to Rank' WHEN 2 THEN 'Low' WHEN 3 THEN 'Medium' WHEN 4 THEN 'High' END AS potential,
         performance
  FROM pay_review_current
),
long AS (
  UNPIVOT (SELECT 'feb' AS cohort, coalesce(market_band, '?') AS market_band, coalesce(adjustment_band, '?') AS adjustment_band,
                  coalesce(potential, '?') AS potential, coalesce(performance, '?') AS performance FROM banded
           UNION ALL
           SELECT 'june', coalesce(market_band, '?'), coalesce(adjustment_band, '?'), coalesce(potential, '?'), coalesce(performance, '?') FROM june)
  ON market_band, adjustment_band, potential, performance INTO NAME feature VALUE found
),
levels AS (
  SELECT 'market_band' AS feature, unnest(['<=80', '80-95', '95-130', '>130', 'Missing']) AS level
  UNION ALL SELECT 'adjustment_band', unnest(['<=0.2', '0.2-3', '>3', 'Missing'])
  UNION ALL SELECT 'potential', unnest(['High', 'Low', 'Medium', 'Too Early to Rank', 'Missing'])
  UNION ALL SELECT 'performance', unnest(['Developing Contributor', 'Exceptional Contributor', 'Not Performing', 'Successful Contributor', 'Missing'])
),
placed AS (
  SELECT l.cohort, l.feature, coalesce(v.level, 'Missing') AS level
  FROM long l LEFT JOIN levels v ON v.feature = l.feature AND v.level = l.found AND v.level <> 'Missing'
),
counts AS (
  SELECT v.feature, v.level, count(*) FILTER (WHERE cohort = 'feb') AS f, count(*) FILTER (WHERE cohort = 'june') AS j
  FROM levels v LEFT JOIN placed p ON p.feature = v.feature AND p.level = v.level GROUP BY ALL
),
shares AS (SELECT *, f / (SELECT count(*) FROM banded) AS fs, j / (SELECT count(*) FROM june) AS js FROM counts),
parts AS (SELECT *, CASE WHEN f > 0 AND j > 0 THEN (js - fs) * ln(js / fs) END AS part FROM shares)
SELECT feature, level, f AS n_february, j AS n_june, part AS psi_part,
       coalesce(sum(part) OVER (PARTITION BY feature), 0) AS feature_psi
FROM parts
