-- Minimum, maximum and count of the annualized rate per position-based pay band.
SELECT pay_rank, min(current_annualized_rate) AS min_rate, max(current_annualized_rate) AS max_rate, count(*) AS n
FROM (
  SELECT current_annualized_rate,
         CAST(CASE WHEN n = 1 THEN 0 ELSE greatest(0, floor((5 * i + n - 2) / (n - 1)) - 1) END AS INTEGER) AS pay_rank
  FROM (
    SELECT current_annualized_rate,
           row_number() OVER (ORDER BY current_annualized_rate DESC, employee_id ASC) - 1 AS i,
           count(*) OVER () AS n
    FROM pay_review_current WHERE current_annualized_rate IS NOT NULL
  )
)
GROUP BY pay_rank
