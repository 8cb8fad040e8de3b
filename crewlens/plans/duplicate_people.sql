-- Employee ids held by more than one row of the HR master.
WITH copies AS (SELECT *, count(*) AS copies FROM people GROUP BY ALL)
SELECT id_win, sum(copies)::BIGINT AS n_rows, count(*) AS n_distinct, count(DISTINCT hire_date) AS n_hire_dates
FROM copies GROUP BY id_win HAVING sum(copies) > 1
