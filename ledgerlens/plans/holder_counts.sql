-- Dispositions per account.
SELECT account_id, count(DISTINCT disp_id) AS ndisp FROM disp WHERE account_id IS NOT NULL GROUP BY 1
