WITH earlier AS (SELECT * FROM trans WHERE date <= 971215),
old AS (
-- @include monthly_stats trans=earlier
),
new AS (
-- @include monthly_stats
),
changed AS (
    SELECT account_id, month_end FROM (
        SELECT account_id, month_end, metric, value, 'old' AS version FROM (
            UNPIVOT (SELECT account_id, month_end, COLUMNS(* EXCLUDE (account_id, month_end))::double FROM old)
            ON * EXCLUDE (account_id, month_end) INTO NAME metric VALUE value)
        UNION ALL
        SELECT account_id, month_end, metric, value, 'new' FROM (
            UNPIVOT (SELECT account_id, month_end, COLUMNS(* EXCLUDE (account_id, month_end))::double FROM new)
            ON * EXCLUDE (account_id, month_end) INTO NAME metric VALUE value))
    GROUP BY account_id, month_end, metric
    -- A metric without a value has no row here, so one row means that only one version has a value.
    HAVING count(*) = 1 OR max(value) - min(value) >= 0.005)
SELECT new.account_id, new.month_end, CASE WHEN old.account_id IS NULL THEN 'added' ELSE 'changed' END AS change,
    old.balance_avg AS balance_avg_before, new.balance_avg AS balance_avg_after,
    round(old.savings, 2) AS savings_before, round(new.savings, 2) AS savings_after
FROM new LEFT JOIN old USING (account_id, month_end)
WHERE (new.account_id, new.month_end) IN (SELECT DISTINCT account_id, month_end FROM changed)
