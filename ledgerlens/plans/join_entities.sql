-- Five full outer joins; a NULL key matches nothing, unmatched rows keep NULLs.
SELECT coalesce(a.account_id, l.account_id, d.account_id) AS account_id, l.loan_id,
       coalesce(d.disp_id, cd.disp_id) AS disp_id, coalesce(d.client_id, c.client_id) AS client_id,
       d.type AS disp_type, a.district_id AS account_district_id,
       c.district_id AS client_district_id, di.A1, cd.card_id, l.status
FROM account a
FULL OUTER JOIN loan l ON l.account_id = a.account_id
FULL OUTER JOIN disp d ON d.account_id = coalesce(a.account_id, l.account_id)
FULL OUTER JOIN client c ON c.client_id = d.client_id
FULL OUTER JOIN district di ON di.A1 = a.district_id
FULL OUTER JOIN card cd ON cd.disp_id = d.disp_id
