-- Distinct accounts in the ledger, among borrowers and per loan status.
SELECT 'ledger' AS "group", count(DISTINCT account_id) AS accounts FROM trans
UNION ALL SELECT 'borrowers', count(DISTINCT account_id) FROM loan
UNION ALL SELECT s, (SELECT count(DISTINCT account_id) FROM loan WHERE upper(trim(status)) = s)
FROM (VALUES ('A'), ('B'), ('C'), ('D')) AS t(s)
