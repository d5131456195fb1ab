-- Instalments outstanding on profile rows of finished unpaid loans (status B): one row
-- per disposition whose account, client and account district exist, and loan of its
-- account; unit bins [b - 0.5, b + 0.5) for b = 1..19, the last closed at 19.5.
WITH rp AS (
-- @include repayment_progress
),
vals AS (
    SELECT CAST(rp.remaining AS DOUBLE) AS v
    FROM disp d
    JOIN account a ON a.account_id = d.account_id
    JOIN client c ON c.client_id = d.client_id
    JOIN district di ON di.A1 = a.district_id
    JOIN loan l ON l.account_id = d.account_id
    JOIN rp ON rp.loan_id = l.loan_id
    WHERE upper(trim(l.status)) = 'B' AND rp.remaining IS NOT NULL
),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 20))
SELECT b.bin, b.bin - 0.5 AS lower, b.bin + 0.5 AS upper,
       CAST(count(v.v) AS BIGINT) AS rows
FROM bins b
LEFT JOIN vals v ON (v.v >= b.bin - 0.5 AND v.v < b.bin + 0.5) OR (b.bin = 19 AND v.v = 19.5)
GROUP BY b.bin
