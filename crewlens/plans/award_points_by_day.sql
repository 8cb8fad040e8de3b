-- Award-code scans joined to their baskets, per transaction date and code, over the whole history.
SELECT t.trans_dt, s.scan_cd, count(*) AS n_scans, count(DISTINCT s.pos_trans_id) AS n_baskets,
       sum(t.bskt_earn_pnt_qty)::BIGINT AS points
FROM loyalty_scans s JOIN loyalty_txns t ON s.pos_trans_id = t.pos_trans_id
WHERE s.scan_cd IN ('19277', '8727')
GROUP BY t.trans_dt, s.scan_cd
