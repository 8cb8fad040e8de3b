-- Award baskets of wallets without staff card, or whose holders had all left.
WITH master AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id_win
      ORDER BY hire_date DESC NULLS LAST, id_win ASC NULLS FIRST, hire_date ASC NULLS FIRST, original_hire_date ASC NULLS FIRST, date_of_birth ASC NULLS FIRST, termination_date ASC NULLS FIRST, effective_date_current_position ASC NULLS FIRST, benefits_service_date ASC NULLS FIRST, comp_most_recent_change_date ASC NULLS FIRST, first_day_of_leave ASC NULLS FIRST, company_service_date ASC NULLS FIRST, job_profile_start_date ASC NULLS FIRST, total_base_pay_amount ASC NULLS FIRST, scheduled_weekly_hours ASC NULLS FIRST, time_in_position ASC NULLS FIRST, yrs_of_service_dec31 ASC NULLS FIRST, terminated ASC NULLS FIRST, termination_category ASC NULLS FIRST, gender ASC NULLS FIRST, time_type ASC NULLS FIRST, employee_type ASC NULLS FIRST, pay_group ASC NULLS FIRST, meal_flag ASC NULLS FIRST, on_leave ASC NULLS FIRST, supervisory_org_subtype ASC NULLS FIRST, job_functions ASC NULLS FIRST, compensation_plan ASC NULLS FIRST
    ) AS rn
    FROM people
  ) WHERE rn = 1
),
baskets AS (
  SELECT DISTINCT t.pos_trans_id, i.cons_wallt_id AS wallet_id, t.trans_dt, t.bskt_earn_pnt_qty AS points
  FROM loyalty_txns t JOIN loyalty_identities i USING (identity_id)
  WHERE t.pos_trans_id IN (SELECT pos_trans_id FROM loyalty_scans WHERE scan_cd IN ('19277', '8727'))
),
holders AS (
  SELECT DISTINCT i.cons_wallt_id AS wallet_id, c.emple_id
  FROM staff_cards c JOIN loyalty_identities i ON right(i.identity_num, 13) = c.pco_card_num
),
judged AS (
  SELECT b.*, CASE
    WHEN NOT EXISTS (SELECT 1 FROM holders h WHERE h.wallet_id = b.wallet_id) THEN 'no_staff_card'
    WHEN NOT EXISTS (
      SELECT 1 FROM holders h LEFT JOIN master m ON m.id_win = h.emple_id
      WHERE h.wallet_id = b.wallet_id AND NOT coalesce(m.terminated = 'Yes' AND m.termination_date < b.trans_dt, false)
    ) THEN 'left' END AS reason
  FROM baskets b
)
SELECT wallet_id, reason, count(*) AS n_baskets, sum(points)::BIGINT AS points, min(trans_dt) AS first_date, max(trans_dt) AS last_date
FROM judged WHERE reason IS NOT NULL GROUP BY wallet_id, reason
