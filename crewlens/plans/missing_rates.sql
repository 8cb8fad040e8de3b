-- Missing count and percentage per column of the February pay-review workbook.
SELECT 'employee_id' AS column_name, count(*) FILTER (WHERE employee_id IS NULL) AS n_missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE employee_id IS NULL) / count(*) END AS pct_missing FROM pay_review_prior
UNION ALL SELECT 'grade' AS column_name, count(*) FILTER (WHERE grade IS NULL) AS n_missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE grade IS NULL) / count(*) END AS pct_missing FROM pay_review_prior
UNION ALL SELECT 'management_board' AS column_name, count(*) FILTER (WHERE management_board IS NULL) AS n_missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE management_board IS NULL) / count(*) END AS pct_missing FROM pay_review_prior
UNION ALL SELECT 'performance' AS column_name, count(*) FILTER (WHERE performance IS NULL) AS n_missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE performance IS NULL) / count(*) END AS pct_missing FROM pay_review_prior
UNION ALL SELECT 'potential' AS column_name, count(*) FILTER (WHERE potential IS NULL) AS n_missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE potential IS NULL) / count(*) END AS pct_missing FROM pay_review_prior
UNION ALL SELECT 'top_talent_2021' AS column_name, count(*) FILTER (WHERE top_talent_2021 IS NULL) AS n_missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE top_talent_2021 IS NULL) / count(*) END AS pct_missing FROM pay_review_prior
UNION ALL SELECT 'hipo_hiper' AS column_name, count(*) FILTER (WHERE hipo_hiper IS NULL) AS n_missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE hipo_hiper IS NULL) / count(*) END AS pct_missing FROM pay_review_prior
UNION ALL SELECT 'hot_skill' AS column_name, count(*) FILTER (WHERE hot_skill IS NULL) AS n_missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE hot_skill IS NULL) / count(*) END AS pct_missing FROM pay_review_prior
UNION ALL SELECT 'current_salary' AS column_name, count(*) FILTER (WHERE current_salary IS NULL OR isnan(current_salary)) AS n_missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE current_salary IS NULL OR isnan(current_salary)) / count(*) END AS pct_missing FROM pay_review_prior
UNION ALL SELECT 'current_annualized_rate' AS column_name, count(*) FILTER (WHERE current_annualized_rate IS NULL OR isnan(current_annualized_rate)) AS n_missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE current_annualized_rate IS NULL OR isnan(current_annualized_rate)) / count(*) END AS pct_missing FROM pay_review_prior
UNION ALL SELECT 'market_reference' AS column_name, count(*) FILTER (WHERE market_reference IS NULL OR isnan(market_reference)) AS n_missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE market_reference IS NULL OR isnan(market_reference)) / count(*) END AS pct_missing FROM pay_review_prior
UNION ALL SELECT 'market_reference_annualized' AS column_name, count(*) FILTER (WHERE market_reference_annualized IS NULL OR isnan(market_reference_annualized)) AS n_missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE market_reference_annualized IS NULL OR isnan(market_reference_annualized)) / count(*) END AS pct_missing FROM pay_review_prior
UNION ALL SELECT 'final_eib_adjustment' AS column_name, count(*) FILTER (WHERE final_eib_adjustment IS NULL OR isnan(final_eib_adjustment)) AS n_missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE final_eib_adjustment IS NULL OR isnan(final_eib_adjustment)) / count(*) END AS pct_missing FROM pay_review_prior
UNION ALL SELECT 'final_eib_annualized_salary' AS column_name, count(*) FILTER (WHERE final_eib_annualized_salary IS NULL OR isnan(final_eib_annualized_salary)) AS n_missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE final_eib_annualized_salary IS NULL OR isnan(final_eib_annualized_salary)) / count(*) END AS pct_missing FROM pay_review_prior
UNION ALL SELECT 'final_internal_ratio' AS column_name, count(*) FILTER (WHERE final_internal_ratio IS NULL OR isnan(final_internal_ratio)) AS n_missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE final_internal_ratio IS NULL OR isnan(final_internal_ratio)) / count(*) END AS pct_missing FROM pay_review_prior
UNION ALL SELECT 'recommended_salary_wage' AS column_name, count(*) FILTER (WHERE recommended_salary_wage IS NULL OR isnan(recommended_salary_wage)) AS n_missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE recommended_salary_wage IS NULL OR isnan(recommended_salary_wage)) / count(*) END AS pct_missing FROM pay_review_prior
UNION ALL SELECT 'recommended_adjustment' AS column_name, count(*) FILTER (WHERE recommended_adjustment IS NULL OR isnan(recommended_adjustment)) AS n_missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE recommended_adjustment IS NULL OR isnan(recommended_adjustment)) / count(*) END AS pct_missing FROM pay_review_prior
UNION ALL SELECT 'adjustment_diff' AS column_name, count(*) FILTER (WHERE adjustment_diff IS NULL OR isnan(adjustment_diff)) AS n_missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE adjustment_diff IS NULL OR isnan(adjustment_diff)) / count(*) END AS pct_missing FROM pay_review_prior
UNION ALL SELECT 'received_adjustment' AS column_name, count(*) FILTER (WHERE received_adjustment IS NULL) AS n_missing, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE received_adjustment IS NULL) / count(*) END AS pct_missing FROM pay_review_prior
