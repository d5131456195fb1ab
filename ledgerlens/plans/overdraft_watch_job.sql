WITH closings AS (
    SELECT account_id, date, arg_max(balance, trans_id) AS balance, make_date(
        CAST(CASE WHEN date // 10000 >= 69 THEN 1900 ELSE 2000 END + date // 10000 AS BIGINT),
        CAST(date // 100 % 100 AS BIGINT), CAST(date % 100 AS BIGINT)) AS day
    FROM trans GROUP BY account_id, date),
numbered AS (
    -- Overdrawn days between the same two other days have the same number.
    SELECT account_id, day, balance, count(*) FILTER (balance >= 0) OVER (PARTITION BY account_id ORDER BY day) AS spell,
        lead(day, 1, DATE '9999-12-31') OVER (PARTITION BY account_id ORDER BY day) AS next_day
    FROM closings),
spells AS (
    SELECT account_id, min(day) AS first_day, nullif(max(next_day), DATE '9999-12-31') - 1 AS last_day,
        min(balance) AS lowest_balance
    FROM numbered WHERE balance < 0 GROUP BY account_id, spell)
SELECT account_id, first_day, last_day, last_day - first_day + 1 AS days, lowest_balance FROM spells
