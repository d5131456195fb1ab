-- The panel month whose end lies in [start month + (k-1) months, start month + k months),
-- for k = 1..60 (lead 1 is the start month), written as a range predicate.
WITH panel AS (
-- @include monthly_stats
),
lo AS (SELECT loan_id, account_id, date_trunc('month', make_date(CAST(CASE WHEN date // 10000 >= 69 THEN 1900 + date // 10000 ELSE 2000 + date // 10000 END AS BIGINT), CAST((date // 100) % 100 AS BIGINT), CAST(date % 100 AS BIGINT))) AS m FROM loan),
grid AS (
    SELECT lo.loan_id, lo.account_id, CAST(ks.range AS INTEGER) AS k,
           CAST(lo.m + to_months(CAST(ks.range AS INTEGER) - 1) AS DATE) AS m0,
           CAST(lo.m + to_months(CAST(ks.range AS INTEGER)) AS DATE) AS m1
    FROM lo CROSS JOIN range(1, 61) ks
)
SELECT g.loan_id, g.k, CAST(g.m1 - INTERVAL 1 DAY AS DATE) AS month_end, p.pos_amount_min, p.pos_amount_max, p.pos_amount_avg, p.pos_count, p.neg_amount_min, p.neg_amount_max, p.neg_amount_avg, p.neg_count, p.balance_min, p.balance_max, p.balance_avg
FROM grid g
LEFT JOIN panel p ON p.account_id = g.account_id AND p.month_end >= g.m0 AND p.month_end < g.m1
