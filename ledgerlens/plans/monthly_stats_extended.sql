-- The monthly panel beside the same 14 metrics over the recurring postings alone
-- (their own first-to-last range and reported balances).  Months outside that range
-- have NULL _rep values; an account without recurring postings has 0 throughout.
WITH panel AS (
-- @include monthly_stats
),
recurring AS (
-- @include recurring_rows
),
recurring_trans AS (SELECT * FROM trans WHERE trans_id IN (SELECT trans_id FROM recurring)),
rep AS (
-- @include monthly_stats trans=recurring_trans
),
has_rep AS (SELECT DISTINCT account_id FROM rep)
SELECT p.account_id, p.month_end,
       p.pos_amount_min,
       p.pos_amount_max,
       p.pos_amount_avg,
       p.pos_count,
       p.pos_sum,
       p.neg_amount_min,
       p.neg_amount_max,
       p.neg_amount_avg,
       p.neg_count,
       p.neg_sum,
       p.balance_min,
       p.balance_max,
       p.balance_avg,
       p.savings,
       CASE WHEN h.account_id IS NULL THEN 0.0 ELSE r.pos_amount_min END AS pos_amount_min_rep,
       CASE WHEN h.account_id IS NULL THEN 0.0 ELSE r.pos_amount_max END AS pos_amount_max_rep,
       CASE WHEN h.account_id IS NULL THEN 0.0 ELSE r.pos_amount_avg END AS pos_amount_avg_rep,
       CASE WHEN h.account_id IS NULL THEN CAST(0 AS BIGINT) ELSE r.pos_count END AS pos_count_rep,
       CASE WHEN h.account_id IS NULL THEN 0.0 ELSE r.pos_sum END AS pos_sum_rep,
       CASE WHEN h.account_id IS NULL THEN 0.0 ELSE r.neg_amount_min END AS neg_amount_min_rep,
       CASE WHEN h.account_id IS NULL THEN 0.0 ELSE r.neg_amount_max END AS neg_amount_max_rep,
       CASE WHEN h.account_id IS NULL THEN 0.0 ELSE r.neg_amount_avg END AS neg_amount_avg_rep,
       CASE WHEN h.account_id IS NULL THEN CAST(0 AS BIGINT) ELSE r.neg_count END AS neg_count_rep,
       CASE WHEN h.account_id IS NULL THEN 0.0 ELSE r.neg_sum END AS neg_sum_rep,
       CASE WHEN h.account_id IS NULL THEN 0.0 ELSE r.balance_min END AS balance_min_rep,
       CASE WHEN h.account_id IS NULL THEN 0.0 ELSE r.balance_max END AS balance_max_rep,
       CASE WHEN h.account_id IS NULL THEN 0.0 ELSE r.balance_avg END AS balance_avg_rep,
       CASE WHEN h.account_id IS NULL THEN 0.0 ELSE r.savings END AS savings_rep
FROM panel p
LEFT JOIN rep r ON r.account_id = p.account_id AND r.month_end = p.month_end
LEFT JOIN has_rep h ON h.account_id = p.account_id
