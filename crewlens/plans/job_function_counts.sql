-- Normalised job-function text with its row count and number of raw spellings.
SELECT lower(trim(regexp_replace(job_functions, '\s+', ' ', 'g'))) AS normalized,
       count(*) AS n, count(DISTINCT job_functions) AS n_spellings
FROM people WHERE job_functions IS NOT NULL
GROUP BY 1
