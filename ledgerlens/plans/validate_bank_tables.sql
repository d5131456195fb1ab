-- Per table: stored rows, distinct first-column values, rows beyond the distinct whole
-- rows, and rows whose reference finds no parent (counted once per row).
SELECT 'trans' AS "table", count(*) AS rows, count(DISTINCT trans_id) AS distinct_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trans)) AS repeated_rows,
       count(*) FILTER (WHERE account_id IS NULL
                        OR account_id NOT IN (SELECT account_id FROM account
                                              WHERE account_id IS NOT NULL)) AS orphan_rows
FROM trans
UNION ALL
SELECT 'account', count(*), count(DISTINCT account_id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM account)),
       count(*) FILTER (WHERE district_id IS NULL
                        OR district_id NOT IN (SELECT A1 FROM district WHERE A1 IS NOT NULL))
FROM account
UNION ALL
SELECT 'client', count(*), count(DISTINCT client_id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM client)),
       count(*) FILTER (WHERE district_id IS NULL
                        OR district_id NOT IN (SELECT A1 FROM district WHERE A1 IS NOT NULL))
FROM client
UNION ALL
SELECT 'disp', count(*), count(DISTINCT disp_id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM disp)),
       count(*) FILTER (WHERE client_id IS NULL
                        OR client_id NOT IN (SELECT client_id FROM client
                                             WHERE client_id IS NOT NULL)
                        OR account_id IS NULL
                        OR account_id NOT IN (SELECT account_id FROM account
                                              WHERE account_id IS NOT NULL))
FROM disp
UNION ALL
SELECT 'card', count(*), count(DISTINCT card_id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card)),
       count(*) FILTER (WHERE disp_id IS NULL
                        OR disp_id NOT IN (SELECT disp_id FROM disp WHERE disp_id IS NOT NULL))
FROM card
UNION ALL
SELECT 'loan', count(*), count(DISTINCT loan_id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan)),
       count(*) FILTER (WHERE account_id IS NULL
                        OR account_id NOT IN (SELECT account_id FROM account
                                              WHERE account_id IS NOT NULL))
FROM loan
UNION ALL
SELECT 'standing_order', count(*), count(DISTINCT order_id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM standing_order)),
       count(*) FILTER (WHERE account_id IS NULL
                        OR account_id NOT IN (SELECT account_id FROM account
                                              WHERE account_id IS NOT NULL))
FROM standing_order
UNION ALL
SELECT 'district', count(*), count(DISTINCT A1),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM district)), 0
FROM district
