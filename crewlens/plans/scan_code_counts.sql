-- Rows per exact scan code, its share of all scans and award-code flags.
SELECT scan_cd, count(*) AS n,
       count(*) / (SELECT count(*) FROM loyalty_scans)::DOUBLE AS share,
       coalesce(scan_cd IN ('19277', '8727'), false) AS is_award_code,
       coalesce(trim(scan_cd) IN ('19277', '8727'), false) AS trimmed_award
FROM loyalty_scans
GROUP BY scan_cd
