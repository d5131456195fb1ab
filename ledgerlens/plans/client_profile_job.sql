-- One row per disposition (whose account, client and account district exist) and loan
-- of its account, with decoded client facts, the account district's facts, flags,
-- labels, holder counts and repayment progress.
WITH bn AS (
-- @include decode_birth_number
),
flags AS (
-- @include client_flags
),
holders AS (
-- @include holder_counts
),
rp AS (
-- @include repayment_progress
)
SELECT d.disp_id, d.client_id, d.account_id, d.type AS disp_type, l.loan_id, bn.gender,
       bn.birthdate, c.district_id AS client_district_id, a.district_id AS account_district_id,
       di.A4, di.A5, di.A6, di.A7, di.A11, di.A13, di.A14, di.A16,
       CAST(flags.has_loan AS INTEGER) AS has_loan, CAST(flags.has_card AS INTEGER) AS has_card,
       l.status,
       CAST(CASE WHEN upper(trim(l.status)) IN ('A', 'C') THEN 0
                 WHEN upper(trim(l.status)) IN ('B', 'D') THEN 1 END AS INTEGER) AS status2,
       make_date(CAST(CASE WHEN l.date // 10000 >= 69 THEN 1900 + l.date // 10000 ELSE 2000 + l.date // 10000 END AS BIGINT), CAST((l.date // 100) % 100 AS BIGINT), CAST(l.date % 100 AS BIGINT)) AS loan_date, l.amount, l.duration, l.payments,
       CAST(holders.ndisp AS BIGINT) AS ndisp, CAST(rp.payments_made AS BIGINT) AS payments_made,
       CAST(rp.remaining AS BIGINT) AS remaining
FROM disp d
JOIN account a ON a.account_id = d.account_id
JOIN client c ON c.client_id = d.client_id
JOIN district di ON di.A1 = a.district_id
JOIN bn ON bn.client_id = d.client_id
JOIN flags ON flags.disp_id = d.disp_id
LEFT JOIN holders ON holders.account_id = d.account_id
LEFT JOIN loan l ON l.account_id = d.account_id
LEFT JOIN rp ON rp.loan_id = l.loan_id
