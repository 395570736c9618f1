-- Monthly turnover per account currency (of the latest snapshot), January to March 2018.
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
legs AS (
    SELECT oper_date AS on_date, credit_account_rk AS account_rk,
           credit_amount, CAST(NULL AS DECIMAL(23,8)) AS debet_amount
    FROM postings WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
    UNION ALL
    SELECT oper_date, debet_account_rk, CAST(NULL AS DECIMAL(23,8)), debet_amount
    FROM postings WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
), totals AS (
    SELECT l.on_date, l.account_rk, c.currency_rk,
           CAST(sum(l.credit_amount) AS DECIMAL(23,8)) AS credit_amount,
           CAST(sum(l.debet_amount) AS DECIMAL(23,8)) AS debet_amount
    FROM legs l JOIN account_currency c ON c.account_rk = l.account_rk
    GROUP BY l.on_date, l.account_rk, c.currency_rk
), turnover AS (
    SELECT t.on_date, t.account_rk, t.currency_rk, t.credit_amount, t.debet_amount,
           CAST(round(t.credit_amount * coalesce(r.reduced_cource, 1), 8) AS DECIMAL(23,8)) AS credit_amount_rub,
           CAST(round(t.debet_amount * coalesce(r.reduced_cource, 1), 8) AS DECIMAL(23,8)) AS debet_amount_rub
    FROM totals t LEFT JOIN rates r ON r.currency_rk = t.currency_rk AND r.data_actual_date = t.on_date
)
SELECT CAST(date_trunc('month', on_date) AS DATE) AS month_start, currency_rk,
       count(DISTINCT account_rk) AS accounts,
       CAST(sum(debet_amount) AS DECIMAL(38,8)) AS debet_amount,
       CAST(sum(debet_amount_rub) AS DECIMAL(38,8)) AS debet_amount_rub,
       CAST(sum(credit_amount) AS DECIMAL(38,8)) AS credit_amount,
       CAST(sum(credit_amount_rub) AS DECIMAL(38,8)) AS credit_amount_rub
FROM turnover GROUP BY 1, 2
