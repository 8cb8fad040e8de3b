-- Baskets loaded more than one day after their transaction date, per transaction date.
SELECT trans_dt,
       count(*) AS n_rows,
       count(*) FILTER (WHERE CAST(rec_load_tms AS DATE) - trans_dt > 1) AS n_late,
       sum(bskt_earn_pnt_qty) FILTER (WHERE CAST(rec_load_tms AS DATE) - trans_dt > 1)::BIGINT AS late_points,
       max(CAST(rec_load_tms AS DATE) - trans_dt) FILTER (WHERE CAST(rec_load_tms AS DATE) - trans_dt > 1)::INTEGER AS max_delay_days
FROM loyalty_txns
GROUP BY trans_dt
