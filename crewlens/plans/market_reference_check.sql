-- Annual market reference as given and as derived, and rows whose market-ratio band differs, per grade.
WITH rows AS (
  SELECT grade, final_eib_annualized_salary AS pay, market_reference_annualized AS given,
         CASE WHEN grade LIKE '%Hourly%' THEN market_reference * 280 ELSE market_reference END AS derived
  FROM pay_review_prior WHERE employee_id IS NOT NULL AND grade IS NOT NULL
),
ratios AS (
  SELECT *, CASE WHEN given <> 0 THEN pay / given * 100 END AS a, CASE WHEN derived <> 0 THEN pay / derived * 100 END AS b FROM rows
)
SELECT grade, count(*) AS n, avg(given) AS mean_given, avg(derived) AS mean_derived,
       count(*) FILTER (WHERE (CASE WHEN a > -100 AND a <= 80 THEN 1 WHEN a > 80 AND a <= 95 THEN 2 WHEN a > 95 AND a <= 130 THEN 3 WHEN a > 130 AND a <= 1000 THEN 4 END) IS DISTINCT FROM (CASE WHEN b > -100 AND b <= 80 THEN 1 WHEN b > 80 AND b <= 95 THEN 2 WHEN b > 95 AND b <= 130 THEN 3 WHEN b > 130 AND b <= 1000 THEN 4 END)) AS n_band_changed
FROM ratios GROUP BY grade
