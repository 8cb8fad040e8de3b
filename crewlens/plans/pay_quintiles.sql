-- June rows with a rate in five position-based pay bands, highest pay first.
SELECT employee_id, current_annualized_rate, i AS position,
       CAST(CASE WHEN n = 1 THEN 0 ELSE greatest(0, floor((5 * i + n - 2) / (n - 1)) - 1) END AS INTEGER) AS pay_rank
FROM (
  SELECT employee_id, current_annualized_rate,
         row_number() OVER (ORDER BY current_annualized_rate DESC, employee_id ASC) - 1 AS i,
         count(*) OVER () AS n
  FROM pay_review_current WHERE current_annualized_rate IS NOT NULL
)
