-- Postings repeated with identical ledger values, with copies and distinct arrivals.
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount,
       count(*) AS copies, count(DISTINCT loaded_at) AS arrivals
FROM postings
GROUP BY oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount
HAVING count(*) >= 2
