-- Distinct packed dates of postings, accounts and loans, decoded.
WITH v AS (SELECT date FROM trans UNION SELECT date FROM account UNION SELECT date FROM loan)
SELECT CAST(date AS INTEGER) AS packed, make_date(CAST(CASE WHEN date // 10000 >= 69 THEN 1900 + date // 10000 ELSE 2000 + date // 10000 END AS BIGINT), CAST((date // 100) % 100 AS BIGINT), CAST(date % 100 AS BIGINT)) AS day FROM v WHERE date IS NOT NULL
