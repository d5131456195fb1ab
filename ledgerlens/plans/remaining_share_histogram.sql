-- Percent of months outstanding on the same profile rows, in ten equal bins from the
-- minimum to the maximum (widened by 0.5 each side when they are equal); each bin holds
-- its lower edge, the last also the maximum.  No rows without values.
WITH rp AS (
-- @include repayment_progress
),
vals AS (
    SELECT 100.0 * rp.remaining / l.duration AS v
    FROM disp d
    JOIN account a ON a.account_id = d.account_id
    JOIN client c ON c.client_id = d.client_id
    JOIN district di ON di.A1 = a.district_id
    JOIN loan l ON l.account_id = d.account_id
    JOIN rp ON rp.loan_id = l.loan_id
    WHERE upper(trim(l.status)) = 'B' AND rp.remaining IS NOT NULL AND l.duration <> 0
),
rng AS (
    SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
           CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
    FROM vals HAVING count(*) > 0
),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 11))
SELECT b.bin, r.lo + (b.bin - 1) * (r.hi - r.lo) / 10 AS lower,
       CASE WHEN b.bin = 10 THEN r.hi ELSE r.lo + b.bin * (r.hi - r.lo) / 10 END AS upper,
       CAST(count(v.v) AS BIGINT) AS rows
FROM rng r CROSS JOIN bins b
LEFT JOIN vals v ON v.v >= r.lo + (b.bin - 1) * (r.hi - r.lo) / 10
                AND (v.v < r.lo + b.bin * (r.hi - r.lo) / 10 OR (b.bin = 10 AND v.v <= r.hi))
GROUP BY b.bin, r.lo, r.hi
