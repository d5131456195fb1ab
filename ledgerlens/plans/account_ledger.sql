-- Postings of accounts holding a loan of status B.
WITH p AS (
    SELECT trans_id, any_value(account_id) AS account_id, any_value(date) AS date,
           any_value(type) AS type, any_value(operation) AS operation,
           any_value(amount) AS amount, any_value(balance) AS balance,
           any_value(k_symbol) AS k_symbol, any_value(bank) AS bank, any_value(account) AS account
    FROM trans GROUP BY trans_id),
l AS (
    SELECT trans_id, account_id,
           make_date(CAST(CASE WHEN date // 10000 >= 69 THEN 1900 + date // 10000
                               ELSE 2000 + date // 10000 END AS BIGINT),
                     CAST((date // 100) % 100 AS BIGINT), CAST(date % 100 AS BIGINT)) AS day,
           CASE upper(trim(type)) WHEN 'PRIJEM' THEN 'CREDIT' WHEN 'VYDAJ' THEN 'WITHDRAWAL'
                WHEN 'VYBER' THEN 'WITHDRAWAL IN CASH' END AS typetrans,
           CASE coalesce(nullif(upper(trim(operation)), ''), 'UNKNOWN')
                WHEN 'VKLAD' THEN 'CREDIT IN CASH' WHEN 'PREVOD Z UCTU' THEN 'COLLECTION FROM OTHER BANK'
                WHEN 'VYBER' THEN 'WITHDRAWAL IN CASH' WHEN 'PREVOD NA UCET' THEN 'REMITTANCE TO OTHER BANK'
                WHEN 'VYBER KARTOU' THEN 'CREDIT CARD WITHDRAWAL' WHEN 'UNKNOWN' THEN 'UNKNOWN' END AS operationtrans,
           CASE coalesce(nullif(upper(trim(k_symbol)), ''), 'UNKNOWN')
                WHEN 'POJISTNE' THEN 'INSURANCE PAYMENT' WHEN 'SLUZBY' THEN 'PAYMENT FOR STATEMENT'
                WHEN 'UROK' THEN 'INTEREST CREDITED' WHEN 'SANKC. UROK' THEN 'SANCTION'
                WHEN 'SIPO' THEN 'HOUSEHOLD' WHEN 'DUCHOD' THEN 'PENSION' WHEN 'UVER' THEN 'LOAN PAYMENT'
                WHEN 'UNKNOWN' THEN 'UNKNOWN' END AS k_symboltrans,
           amount,
           CASE WHEN upper(trim(type)) = 'PRIJEM' THEN amount ELSE -amount END AS amount2,
           balance, bank, account, upper(trim(k_symbol)) AS purpose_code
    FROM p)
SELECT trans_id, account_id, day AS date, typetrans, operationtrans, amount, amount2, balance, k_symboltrans
FROM l WHERE account_id IN (SELECT account_id FROM loan WHERE upper(trim(status)) = 'B')
