-- Rows of the latest load per (employee, report date), exact repeats removed.
SELECT DISTINCT h.*
FROM headcount h
JOIN (SELECT employee_id, report_effective_date, max(rec_cre_tms) AS m FROM headcount GROUP BY ALL) l
  ON h.employee_id = l.employee_id AND h.report_effective_date = l.report_effective_date AND h.rec_cre_tms = l.m
