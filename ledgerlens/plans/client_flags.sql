-- Loan-as-owner and card flags per disposition.
SELECT disp_id,
       CASE WHEN upper(trim(type)) = 'OWNER' AND EXISTS (SELECT 1 FROM loan WHERE loan.account_id = disp.account_id)
            THEN 1 ELSE 0 END AS has_loan,
       CASE WHEN EXISTS (SELECT 1 FROM card WHERE card.disp_id = disp.disp_id) THEN 1 ELSE 0 END AS has_card
FROM disp
