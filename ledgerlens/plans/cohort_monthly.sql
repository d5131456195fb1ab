-- Per calendar month and metric over accounts holding a loan of status A or C, after
-- dropping each account's first six panel months: mean = sum of values / accounts with
-- the month, std = sqrt(sum of squared deviations of values / accounts).
WITH panel AS (
-- @include monthly_stats
),
cohort AS (SELECT DISTINCT account_id FROM loan WHERE upper(trim(status)) IN ('A', 'C')),
kept AS (
    SELECT * FROM (
        SELECT p.*, row_number() OVER (PARTITION BY p.account_id ORDER BY p.month_end) AS n
        FROM panel p WHERE p.account_id IN (SELECT account_id FROM cohort)) t
    WHERE n > 6
),
wide AS (
        SELECT account_id, month_end,
               CAST(pos_amount_min AS DOUBLE) AS pos_amount_min,
               CAST(pos_amount_max AS DOUBLE) AS pos_amount_max,
               CAST(pos_amount_avg AS DOUBLE) AS pos_amount_avg,
               CAST(pos_count AS DOUBLE) AS pos_count, CAST(pos_sum AS DOUBLE) AS pos_sum,
               CAST(neg_amount_min AS DOUBLE) AS neg_amount_min,
               CAST(neg_amount_max AS DOUBLE) AS neg_amount_max,
               CAST(neg_amount_avg AS DOUBLE) AS neg_amount_avg,
               CAST(neg_count AS DOUBLE) AS neg_count, CAST(neg_sum AS DOUBLE) AS neg_sum,
               CAST(balance_min AS DOUBLE) AS balance_min,
               CAST(balance_max AS DOUBLE) AS balance_max,
               CAST(balance_avg AS DOUBLE) AS balance_avg, CAST(savings AS DOUBLE) AS savings
        FROM kept
),
long AS (
    SELECT account_id, month_end, metric, value FROM wide
    UNPIVOT INCLUDE NULLS (value FOR metric IN (
        pos_amount_min, pos_amount_max, pos_amount_avg, pos_count, pos_sum,
        neg_amount_min, neg_amount_max, neg_amount_avg, neg_count, neg_sum,
        balance_min, balance_max, balance_avg, savings))
),
means AS (
    SELECT month_end, metric, count(*) AS accounts,
           coalesce(sum(value), 0) / count(*) AS mean
    FROM long GROUP BY month_end, metric
)
SELECT m.month_end, m.metric, m.accounts, m.mean,
       sqrt(coalesce(sum((l.value - m.mean) * (l.value - m.mean)), 0) / m.accounts) AS std
FROM means m JOIN long l ON l.month_end = m.month_end AND l.metric = m.metric
GROUP BY m.month_end, m.metric, m.accounts, m.mean
