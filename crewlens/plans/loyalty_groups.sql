-- Identities connected by a shared wallet, household, card number or employee.
WITH RECURSIVE matches AS (
  SELECT DISTINCT i.identity_id, c.emple_id
  FROM staff_cards c JOIN loyalty_identities i ON right(i.identity_num, 13) = c.pco_card_num
),
held AS (
  SELECT identity_id, 'w' || cons_wallt_id AS v FROM loyalty_identities
  UNION SELECT identity_id, 'h' || hse_hld_wallt_id FROM loyalty_identities
  UNION SELECT identity_id, 'c' || identity_num FROM loyalty_identities WHERE identity_num <> ''
  UNION SELECT identity_id, 'e' || emple_id FROM matches
),
links AS (SELECT DISTINCT a.identity_id AS a, b.identity_id AS b FROM held a JOIN held b USING (v)),
reach AS (
  SELECT identity_id AS start, identity_id AS met FROM loyalty_identities
  UNION
  SELECT r.start, l.b FROM reach r JOIN links l ON l.a = r.met
),
groups AS (SELECT start AS identity_id, min(met) AS group_id FROM reach GROUP BY start)
SELECT g.identity_id, g.group_id, s.n_identities, s.n_employees
FROM groups g
JOIN (SELECT group_id, count(DISTINCT identity_id) AS n_identities, count(DISTINCT emple_id) AS n_employees
      FROM groups LEFT JOIN matches USING (identity_id) GROUP BY group_id) s USING (group_id)
