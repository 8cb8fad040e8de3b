-- Staff cards that match no loyalty identity, with a reason.
SELECT c.emple_id, c.pco_card_num,
       CASE WHEN length(c.pco_card_num) <> 13 THEN 'length'
            WHEN regexp_matches(c.pco_card_num, '[ \t]') THEN 'whitespace'
            WHEN regexp_matches(c.pco_card_num, '[^0-9]') THEN 'not_digits'
            ELSE 'no_identity' END AS reason,
       c.last_snapshot
FROM (SELECT emple_id, pco_card_num, max(snpsht_dt) AS last_snapshot FROM staff_cards GROUP BY ALL) c
WHERE NOT EXISTS (
  SELECT 1 FROM loyalty_identities i WHERE right(i.identity_num, 13) = c.pco_card_num
)
