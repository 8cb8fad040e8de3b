-- Staff award report rows for the eight days ending on the latest transaction date (row_id left out).
WITH d AS (SELECT max(trans_dt) AS as_of FROM loyalty_txns),
b AS (
  SELECT t.identity_id, t.trans_dt, t.drvd_trans_tm, t.bskt_earn_pnt_qty, s.scan_cd
  FROM loyalty_txns t
  JOIN loyalty_scans s ON t.pos_trans_id = s.pos_trans_id
  CROSS JOIN d
  WHERE t.trans_dt BETWEEN d.as_of - 7 AND d.as_of
    AND s.trans_dt BETWEEN d.as_of - 7 AND d.as_of
    AND s.scan_cd IN ('19277', '8727')
),
a AS (
  SELECT i.cons_wallt_id, i.hse_hld_wallt_id, i.identity_num, b.scan_cd,
         strftime(b.trans_dt, '%Y-%m-%d') || ' ' || b.drvd_trans_tm AS trans_date_time,
         sum(b.bskt_earn_pnt_qty) AS points_award
  FROM b JOIN loyalty_identities i ON b.identity_id = i.identity_id
  GROUP BY ALL
),
m AS (
  SELECT DISTINCT c.emple_id, c.pco_card_num, i.cons_wallt_id
  FROM (SELECT DISTINCT emple_id, pco_card_num FROM staff_cards) c
  JOIN (SELECT DISTINCT * FROM loyalty_identities) i ON right(i.identity_num, 13) = c.pco_card_num
),
r AS (SELECT DISTINCT a.*, m.emple_id, m.pco_card_num FROM a LEFT JOIN m ON a.cons_wallt_id = m.cons_wallt_id)
SELECT emple_id AS workday_id, NULL::VARCHAR AS empty_col_1, trans_date_time,
       scan_cd AS plu_number, scan_cd AS one_time_payment_plan,
       NULL::VARCHAR AS empty_col_2, NULL::VARCHAR AS empty_col_3, NULL::VARCHAR AS empty_col_4, NULL::VARCHAR AS empty_col_5,
       points_award::BIGINT AS points_award, cons_wallt_id AS wallet_id, hse_hld_wallt_id, identity_num AS full_pco_num
FROM r
