-- Known card numbers that an unmatched staff card probably means.
WITH numbers AS (
  SELECT right(identity_num, 13) AS num, count(*) AS n_identities FROM loyalty_identities WHERE length(identity_num) >= 13 GROUP BY ALL
),
lonely AS (
  SELECT DISTINCT emple_id, pco_card_num, regexp_replace(pco_card_num, '[ \t]', '', 'g') AS bare
  FROM staff_cards c
  WHERE NOT EXISTS (SELECT 1 FROM loyalty_identities i WHERE right(i.identity_num, 13) = c.pco_card_num)
),
cleaned AS (SELECT emple_id, pco_card_num, lpad(bare, 13, '0') AS c FROM lonely WHERE length(bare) BETWEEN 1 AND 13),
pairs AS (
  SELECT *, list_filter(range(1, 14), lambda i: substr(c, i, 1) <> substr(num, i, 1)) AS off FROM cleaned, numbers
),
judged AS (
  SELECT *, CASE
    WHEN len(off) = 0 THEN 'format'
    WHEN len(off) = 1 THEN 'one_character'
    WHEN len(off) = 2 AND off[2] = off[1] + 1 AND substr(c, off[1], 1) = substr(num, off[2], 1)
         AND substr(c, off[2], 1) = substr(num, off[1], 1) THEN 'swapped' END AS change
  FROM pairs
)
SELECT emple_id, pco_card_num, num AS proposed_num, change, n_identities,
       EXISTS (SELECT 1 FROM staff_cards s WHERE s.pco_card_num = j.num AND s.emple_id <> j.emple_id) AS in_use
FROM judged j
WHERE change = 'format' OR (change IS NOT NULL AND c NOT IN (SELECT num FROM numbers))
