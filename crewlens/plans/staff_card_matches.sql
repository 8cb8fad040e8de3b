-- Staff cards matched to loyalty identities by the last 13 characters of the card number.
SELECT DISTINCT c.emple_id, c.pco_card_num, i.identity_id, i.cons_wallt_id, i.hse_hld_wallt_id
FROM (SELECT DISTINCT emple_id, pco_card_num FROM staff_cards) c
JOIN loyalty_identities i ON right(i.identity_num, 13) = c.pco_card_num
