-- Loan start plus duration calendar months, the day clamped to the month.
SELECT loan_id, make_date(CAST(CASE WHEN date // 10000 >= 69 THEN 1900 + date // 10000 ELSE 2000 + date // 10000 END AS BIGINT), CAST((date // 100) % 100 AS BIGINT), CAST(date % 100 AS BIGINT)) AS start_date, duration, CAST(make_date(CAST(CASE WHEN date // 10000 >= 69 THEN 1900 + date // 10000 ELSE 2000 + date // 10000 END AS BIGINT), CAST((date // 100) % 100 AS BIGINT), CAST(date % 100 AS BIGINT)) + to_months(duration) AS DATE) AS end_date FROM loan
