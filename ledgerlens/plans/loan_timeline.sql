-- Every panel month of each loan's account, placed at (month end - start) days / 30.
WITH panel AS (
-- @include monthly_stats
),
lo AS (SELECT loan_id, account_id, make_date(CAST(CASE WHEN date // 10000 >= 69 THEN 1900 + date // 10000 ELSE 2000 + date // 10000 END AS BIGINT), CAST((date // 100) % 100 AS BIGINT), CAST(date % 100 AS BIGINT)) AS start_date FROM loan)
SELECT lo.loan_id, p.month_end, CAST(p.month_end - lo.start_date AS INTEGER) AS days,
       (p.month_end - lo.start_date) / 30.0 AS offset_exact,
       CAST(trunc((p.month_end - lo.start_date) / 30.0) AS INTEGER) AS "offset",
       p.balance_avg, p.savings
FROM lo JOIN panel p ON p.account_id = lo.account_id
