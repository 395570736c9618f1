-- Each account's version (latest starting by 2018-01-31, else earliest) mapped to its chart version.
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
chart_rows AS (
    SELECT *, row_number() OVER () AS rn FROM ledger_accounts
), chart AS (
    SELECT ledger_account, start_date, arg_max({'ch': chapter, 'cc': characteristic}, rn) AS v
    FROM chart_rows GROUP BY ledger_account, start_date
), chart_pick AS (
    SELECT ledger_account,
           coalesce(arg_max(v, start_date) FILTER (WHERE start_date <= DATE '2018-01-31'), arg_min(v, start_date)) AS v
    FROM chart GROUP BY ledger_account
), picked AS (
    SELECT account_rk,
           coalesce(arg_max({'n': account_number, 't': char_type}, data_actual_date)
                      FILTER (WHERE data_actual_date <= DATE '2018-01-31'),
                    arg_min({'n': account_number, 't': char_type}, data_actual_date)) AS v
    FROM versions GROUP BY account_rk
)
SELECT p.account_rk, p.v.n AS account_number, c.ledger_account, c.v.ch AS chapter,
       c.v.cc AS chart_characteristic, p.v.t AS char_type
FROM picked p JOIN chart_pick c ON c.ledger_account = CAST(substr(p.v.n, 1, 5) AS INTEGER)
