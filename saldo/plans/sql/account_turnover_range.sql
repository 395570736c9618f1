-- Daily turnover of January 2018: per account and operation day, the credit and
-- debit legs summed in account currency and converted at the rate starting that day.
WITH snap_rows AS (
    SELECT *, row_number() OVER () AS rn FROM balance_snapshots
), snapshots AS (
    SELECT on_date, account_rk, arg_min({'v': currency_rk}, rn).v AS currency_rk
    FROM snap_rows GROUP BY on_date, account_rk
), account_currency AS (
    SELECT account_rk, arg_max({'v': currency_rk}, on_date).v AS currency_rk
    FROM snapshots GROUP BY account_rk
), rate_rows AS (
    SELECT *, row_number() OVER () AS rn FROM exchange_rates
), rates AS (
    SELECT currency_rk, data_actual_date, arg_max({'v': reduced_cource}, rn).v AS reduced_cource
    FROM rate_rows GROUP BY currency_rk, data_actual_date
), legs AS (
    SELECT oper_date AS on_date, credit_account_rk AS account_rk,
           credit_amount, CAST(NULL AS DECIMAL(23,8)) AS debet_amount
    FROM postings WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
    UNION ALL
    SELECT oper_date, debet_account_rk, CAST(NULL AS DECIMAL(23,8)), debet_amount
    FROM postings WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
), totals AS (
    SELECT on_date, account_rk,
           CAST(sum(credit_amount) AS DECIMAL(23,8)) AS credit_amount,
           CAST(sum(debet_amount) AS DECIMAL(23,8)) AS debet_amount
    FROM legs GROUP BY on_date, account_rk
)
SELECT t.on_date, t.account_rk,
       t.credit_amount,
       CAST(round(t.credit_amount * coalesce(r.reduced_cource, 1), 8) AS DECIMAL(23,8)) AS credit_amount_rub,
       t.debet_amount,
       CAST(round(t.debet_amount * coalesce(r.reduced_cource, 1), 8) AS DECIMAL(23,8)) AS debet_amount_rub
FROM totals t
JOIN account_currency c ON c.account_rk = t.account_rk
LEFT JOIN rates r ON r.currency_rk = c.currency_rk AND r.data_actual_date = t.on_date
