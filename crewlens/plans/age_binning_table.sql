-- Binning table of age against leaving with Missing and Totals rows (measured to today).
WITH features AS (
WITH f0 AS (
  SELECT id_win, hire_date,
    CAST(round_even((12 * (year(coalesce(termination_date, current_date)) - year(date_of_birth)) + month(coalesce(termination_date, current_date)) - month(date_of_birth)) / 12.0, 0) AS INTEGER) AS age,
    CAST(round_even((12 * (year(coalesce(termination_date, current_date)) - year(hire_date)) + month(coalesce(termination_date, current_date)) - month(hire_date)) / 12.0, 0) AS INTEGER) AS tenure,
    coalesce(effective_date_current_position > original_hire_date, false) AS promoted,
    CASE WHEN terminated = 'Yes' THEN 1 ELSE 0 END AS terminated,
    termination_date, termination_category, gender, time_type, employee_type, pay_group,
    lower(trim(regexp_replace(job_functions, '\s+', ' ', 'g'))) AS job_functions,
    total_base_pay_amount, scheduled_weekly_hours
  FROM people
)
SELECT id_win, age, tenure, promoted, terminated, termination_date, termination_category, gender, time_type, employee_type, pay_group, job_functions, total_base_pay_amount, scheduled_weekly_hours FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id_win
    ORDER BY hire_date DESC NULLS LAST, id_win ASC NULLS FIRST, age ASC NULLS FIRST, tenure ASC NULLS FIRST, promoted ASC NULLS FIRST, terminated ASC NULLS FIRST, termination_date ASC NULLS FIRST, termination_category ASC NULLS FIRST, gender ASC NULLS FIRST, time_type ASC NULLS FIRST, employee_type ASC NULLS FIRST, pay_group ASC NULLS FIRST, job_functions ASC NULLS FIRST, total_base_pay_amount ASC NULLS FIRST, scheduled_weekly_hours ASC NULLS FIRST
  ) AS rn
  FROM f0
) WHERE rn = 1
),
b AS (SELECT coalesce(CASE WHEN age >= 0 AND age < 25 THEN ' <25' WHEN age >= 25 AND age < 35 THEN '25 - 35' WHEN age >= 35 AND age < 50 THEN '35 - 50' WHEN age >= 50 AND age < 58 THEN '50 - 58' WHEN age >= 58 AND age < 100 THEN '>58' END, 'Missing') AS bin, terminated FROM features),
g AS (SELECT bin, sum(n)::BIGINT AS n, sum(e)::BIGINT AS events, (sum(n) - sum(e))::BIGINT AS non_events
      FROM (SELECT bin, count(*) AS n, sum(terminated) AS e FROM b GROUP BY bin UNION ALL SELECT 'Missing', 0, 0)
      GROUP BY bin),
t AS (SELECT sum(n) AS tot_n, sum(events) AS tot_e, sum(non_events) AS tot_m FROM g),
pq AS (SELECT g.*, t.tot_n, g.events / t.tot_e AS p, g.non_events / t.tot_m AS q,
              g.events > 0 AND g.non_events > 0 AND t.tot_e > 0 AND t.tot_m > 0 AS ok FROM g CROSS JOIN t),
tab AS (SELECT bin, n, CASE WHEN tot_n > 0 THEN n / tot_n END AS share, events, non_events,
               CASE WHEN n > 0 THEN events / n END AS event_rate,
               CASE WHEN ok THEN ln(q / p) END AS woe,
               CASE WHEN ok THEN (q - p) * ln(q / p) END AS iv,
               CASE WHEN ok THEN 0.5 * (p * ln(2.0 * p / (p + q)) + q * ln(2.0 * q / (p + q))) END AS js
        FROM pq)
SELECT bin, n, share, events, non_events, event_rate, woe, iv, js FROM tab
UNION ALL
SELECT 'Totals', sum(n)::BIGINT, CASE WHEN sum(n) > 0 THEN 1.0 END, sum(events)::BIGINT, sum(non_events)::BIGINT,
       CASE WHEN sum(n) > 0 THEN sum(events) / sum(n) END, NULL, sum(iv), sum(js)
FROM tab
