-- Rows copied per table by the access smoke test (at most ten each, no date filter).
SELECT 'headcount' AS table_name, least(10, count(*))::BIGINT AS copied_rows FROM headcount
UNION ALL SELECT 'timecards', least(10, count(*))::BIGINT FROM timecards
UNION ALL SELECT 'loyalty_txns', least(10, count(*))::BIGINT FROM loyalty_txns
UNION ALL SELECT 'loyalty_scans', least(10, count(*))::BIGINT FROM loyalty_scans
UNION ALL SELECT 'loyalty_identities', least(10, count(*))::BIGINT FROM loyalty_identities
