-- Owner's age at the loan start: days / 365.
WITH b AS (
    SELECT loan.loan_id, loan.account_id, d.disp_id, c.client_id,
           CASE WHEN (c.birth_number // 100) % 100 > 50 THEN 1 ELSE 0 END AS gender,
           make_date(CAST(1900 + c.birth_number // 10000 AS BIGINT),
                     CAST(CASE WHEN (c.birth_number // 100) % 100 > 50 THEN (c.birth_number // 100) % 100 - 50
                               ELSE (c.birth_number // 100) % 100 END AS BIGINT),
                     CAST(c.birth_number % 100 AS BIGINT)) AS birthdate,
           make_date(CAST(CASE WHEN loan.date // 10000 >= 69 THEN 1900 + loan.date // 10000 ELSE 2000 + loan.date // 10000 END AS BIGINT),
                     CAST((loan.date // 100) % 100 AS BIGINT), CAST(loan.date % 100 AS BIGINT)) AS start_date,
           loan.status
    FROM loan JOIN disp d ON d.account_id = loan.account_id AND upper(trim(d.type)) = 'OWNER'
    JOIN client c ON c.client_id = d.client_id)
SELECT loan_id, client_id, date_diff('day', birthdate, start_date) / 365.0 AS age FROM b
