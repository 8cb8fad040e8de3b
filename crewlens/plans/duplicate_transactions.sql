-- Transaction ids loaded more than once.
WITH copies AS (SELECT *, count(*) AS copies FROM loyalty_txns GROUP BY ALL)
SELECT pos_trans_id, sum(copies)::BIGINT AS n_rows, count(*) AS n_distinct,
       min(rec_load_tms) AS first_loaded, max(rec_load_tms) AS last_loaded
FROM copies GROUP BY pos_trans_id HAVING sum(copies) > 1
