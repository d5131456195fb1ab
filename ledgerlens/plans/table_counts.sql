-- Stored rows per bank table.
SELECT 'trans' AS "table", count(*) AS rows FROM trans
UNION ALL SELECT 'account', count(*) FROM account
UNION ALL SELECT 'client', count(*) FROM client
UNION ALL SELECT 'disp', count(*) FROM disp
UNION ALL SELECT 'card', count(*) FROM card
UNION ALL SELECT 'loan', count(*) FROM loan
UNION ALL SELECT 'standing_order', count(*) FROM standing_order
UNION ALL SELECT 'district', count(*) FROM district
