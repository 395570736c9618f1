-- Monthly postings between the ledger accounts (number prefix of the version valid on the
-- operation day, null when none or several) of the debit and credit legs, January to March 2018.
WITH snap_rows AS (
    SELECT *, row_number() OVER () AS rn FROM balance_snapshots
), snapshots AS (
    SELECT on_date, account_rk,
           arg_min({'v': currency_rk}, rn).v AS currency_rk,
           arg_max({'v': balance_out}, rn).v AS balance_out
    FROM snap_rows GROUP BY on_date, account_rk
), account_currency AS (
    SELECT account_rk, arg_max({'v': currency_rk}, on_date).v AS currency_rk
    FROM snapshots GROUP BY account_rk
), rate_rows AS (
    SELECT *, row_number() OVER () AS rn FROM exchange_rates
), rates AS (
    SELECT currency_rk, data_actual_date,
           arg_min({'v': data_actual_end_date}, rn).v AS data_actual_end_date,
           arg_max({'v': reduced_cource}, rn).v AS reduced_cource
    FROM rate_rows GROUP BY currency_rk, data_actual_date
), acc_rows AS (
    SELECT *, row_number() OVER () AS rn FROM accounts
), versions AS (
    SELECT account_rk, data_actual_date,
           arg_min({'v': data_actual_end_date}, rn).v AS data_actual_end_date,
           arg_max({'v': account_number}, rn).v AS account_number,
           arg_max({'v': char_type}, rn).v AS char_type,
           arg_max({'v': currency_rk}, rn).v AS currency_rk,
           arg_max({'v': currency_code}, rn).v AS currency_code
    FROM acc_rows GROUP BY account_rk, data_actual_date
),
p AS (
    SELECT *, row_number() OVER () AS pid FROM postings
    WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
), debit AS (
    SELECT p.pid, CASE WHEN count(v.account_rk) = 1 THEN substr(max(v.account_number), 1, 5) END AS ledger
    FROM p LEFT JOIN versions v ON v.account_rk = p.debet_account_rk
                              AND p.oper_date BETWEEN v.data_actual_date AND v.data_actual_end_date
    GROUP BY p.pid
), credit AS (
    SELECT p.pid, CASE WHEN count(v.account_rk) = 1 THEN substr(max(v.account_number), 1, 5) END AS ledger
    FROM p LEFT JOIN versions v ON v.account_rk = p.credit_account_rk
                              AND p.oper_date BETWEEN v.data_actual_date AND v.data_actual_end_date
    GROUP BY p.pid
)
SELECT CAST(date_trunc('month', p.oper_date) AS DATE) AS month_start, d.ledger AS debit_ledger,
       c.ledger AS credit_ledger, count(*) AS postings,
       CAST(sum(p.debet_amount) AS DECIMAL(38,8)) AS debet_amount,
       CAST(sum(p.credit_amount) AS DECIMAL(38,8)) AS credit_amount
FROM p JOIN debit d ON d.pid = p.pid JOIN credit c ON c.pid = p.pid
GROUP BY 1, 2, 3
