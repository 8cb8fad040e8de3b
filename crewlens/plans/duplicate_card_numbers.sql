-- Card numbers carried by more than one identity row.
SELECT identity_num, right(identity_num, 13) AS card_suffix,
       count(DISTINCT identity_id) AS n_identities, count(DISTINCT cons_wallt_id) AS n_wallets
FROM loyalty_identities
WHERE identity_num IS NOT NULL
GROUP BY identity_num
HAVING count(*) >= 2
