-- Good (status A, C) against bad (B, D) loans per signed month offset: lags of the 20
-- months before the start as -k, leads of the 60 months from it as +k, over balance_avg.
WITH b AS (
-- @include months_before
),
a AS (
-- @include months_after
),
aligned AS (
    SELECT loan_id, -k AS "offset", balance_avg AS v FROM b
    UNION ALL
    SELECT loan_id, k AS "offset", balance_avg AS v FROM a
),
lab AS (
    SELECT loan_id, CASE WHEN upper(trim(status)) IN ('A', 'C') THEN 0
                         WHEN upper(trim(status)) IN ('B', 'D') THEN 1 END AS status2
    FROM loan
)
SELECT CAST(status2 AS INTEGER) AS status2, CAST(al."offset" AS INTEGER) AS "offset",
       count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, max(v) AS max
FROM aligned al JOIN lab USING (loan_id)
WHERE status2 IS NOT NULL
GROUP BY status2, al."offset"
