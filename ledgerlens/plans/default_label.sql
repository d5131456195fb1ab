-- Good (0) or bad (1) loan from its status.
SELECT loan_id, status,
       CASE WHEN upper(trim(status)) IN ('A', 'C') THEN 0 WHEN upper(trim(status)) IN ('B', 'D') THEN 1 END AS status2
FROM loan
