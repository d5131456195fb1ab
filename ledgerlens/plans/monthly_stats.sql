-- Monthly account panel, written the literal way: every calendar day of an
-- account from its first to its last posting day carries the closing balance
-- of the latest posting day (as-of join), and flows are plain aggregates.
WITH p AS (
    SELECT trans_id, any_value(account_id) AS account_id, any_value(date) AS date,
           any_value(type) AS type, any_value(amount) AS amount, any_value(balance) AS balance
    FROM trans GROUP BY trans_id),
l AS (
    SELECT trans_id, account_id,
           make_date(CAST(CASE WHEN date // 10000 >= 69 THEN 1900 + date // 10000
                               ELSE 2000 + date // 10000 END AS BIGINT),
                     CAST((date // 100) % 100 AS BIGINT), CAST(date % 100 AS BIGINT)) AS day,
           CASE WHEN upper(trim(type)) = 'PRIJEM' THEN amount ELSE -amount END AS amount2,
           balance
    FROM p),
eod AS (SELECT account_id, day, arg_max(balance, trans_id) AS bal FROM l GROUP BY 1, 2),
span AS (SELECT account_id, min(day) AS d0, max(day) AS d1 FROM eod GROUP BY 1),
days AS (
    SELECT s.account_id, CAST(g.d AS DATE) AS day
    FROM span s, generate_series(CAST(s.d0 AS TIMESTAMP), CAST(s.d1 AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)),
filled AS (
    SELECT d.account_id, d.day, e.bal
    FROM days d ASOF JOIN eod e ON d.account_id = e.account_id AND d.day >= e.day),
bal AS (
    SELECT account_id, last_day(day) AS month_end, min(bal) AS balance_min,
           max(bal) AS balance_max, avg(bal) AS balance_avg
    FROM filled GROUP BY 1, 2),
pos AS (
    SELECT account_id, last_day(day) AS month_end, min(amount2) AS mn, max(amount2) AS mx,
           avg(amount2) AS av, count(*) AS n, sum(amount2) AS s
    FROM l WHERE amount2 > 0 GROUP BY 1, 2),
neg AS (
    SELECT account_id, last_day(day) AS month_end, min(amount2) AS mn, max(amount2) AS mx,
           avg(amount2) AS av, count(*) AS n, sum(amount2) AS s
    FROM l WHERE amount2 < 0 GROUP BY 1, 2)
SELECT b.account_id, b.month_end,
       pos.mn AS pos_amount_min, pos.mx AS pos_amount_max, pos.av AS pos_amount_avg,
       CAST(coalesce(pos.n, 0) AS BIGINT) AS pos_count, coalesce(pos.s, 0) AS pos_sum,
       neg.mn AS neg_amount_min, neg.mx AS neg_amount_max, neg.av AS neg_amount_avg,
       CAST(coalesce(neg.n, 0) AS BIGINT) AS neg_count, coalesce(neg.s, 0) AS neg_sum,
       b.balance_min, b.balance_max, b.balance_avg,
       coalesce(pos.s, 0) + coalesce(neg.s, 0) AS savings
FROM bal b
LEFT JOIN pos ON pos.account_id = b.account_id AND pos.month_end = b.month_end
LEFT JOIN neg ON neg.account_id = b.account_id AND neg.month_end = b.month_end
