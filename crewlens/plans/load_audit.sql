-- Per loaded file: rows, employees, report dates, load times and exact repeats.
WITH copies AS (SELECT *, count(*) AS copies FROM headcount GROUP BY ALL)
SELECT src_file_nm,
       sum(copies)::BIGINT AS n_rows,
       count(DISTINCT employee_id) AS n_employees,
       min(report_effective_date) AS min_report_date,
       max(report_effective_date) AS max_report_date,
       min(rec_cre_tms) AS first_loaded,
       max(rec_cre_tms) AS last_loaded,
       (sum(copies) - count(*))::BIGINT AS n_exact_repeats
FROM copies
GROUP BY src_file_nm
