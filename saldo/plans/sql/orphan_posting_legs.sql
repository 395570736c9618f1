-- Accounts on posting legs with no balance snapshot on any date.
WITH legs AS (
    SELECT credit_account_rk AS account_rk, 1 AS c, 0 AS d, oper_date FROM postings
    UNION ALL
    SELECT debet_account_rk, 0, 1, oper_date FROM postings
)
SELECT account_rk, sum(c) AS credit_legs, sum(d) AS debit_legs,
       min(oper_date) AS first_date, max(oper_date) AS last_date
FROM legs
WHERE account_rk NOT IN (SELECT account_rk FROM balance_snapshots)
GROUP BY account_rk
