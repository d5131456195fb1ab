-- Per account and metric over the months where the metric has a value.
WITH panel AS (
-- @include monthly_stats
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
        FROM panel
),
long AS (
    SELECT account_id, month_end, metric, value FROM wide
    UNPIVOT INCLUDE NULLS (value FOR metric IN (
        pos_amount_min, pos_amount_max, pos_amount_avg, pos_count, pos_sum,
        neg_amount_min, neg_amount_max, neg_amount_avg, neg_count, neg_sum,
        balance_min, balance_max, balance_avg, savings))
)
SELECT account_id, metric, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM long GROUP BY account_id, metric
