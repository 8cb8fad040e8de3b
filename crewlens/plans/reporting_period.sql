-- Report week ending on the latest report date, with its fiscal year, week and period.
WITH latest AS (SELECT max(report_effective_date) AS to_date FROM headcount)
SELECT l.to_date - 6 AS from_date, l.to_date, l.to_date AS reporting_date,
       c.yr_num::INTEGER AS year, c.wk_of_yr_num::INTEGER AS week, c.pd_of_yr_num::INTEGER AS period
FROM latest l LEFT JOIN fiscal_calendar c ON c.cal_dt = l.to_date
