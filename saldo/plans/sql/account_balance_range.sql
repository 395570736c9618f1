-- Daily balances of January 2018 computed day by day with a recursive query: each
-- day's balance is the previous day's plus the signed turnover, for accounts with a
-- version valid that day, revalued at the rate whose interval contains the day.
WITH RECURSIVE snap_rows AS (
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
           arg_max({'v': char_type}, rn).v AS char_type,
           arg_max({'v': currency_rk}, rn).v AS currency_rk
    FROM acc_rows GROUP BY account_rk, data_actual_date
), legs AS (
    SELECT oper_date AS on_date, credit_account_rk AS account_rk,
           credit_amount, CAST(NULL AS DECIMAL(23,8)) AS debet_amount
    FROM postings WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
    UNION ALL
    SELECT oper_date, debet_account_rk, CAST(NULL AS DECIMAL(23,8)), debet_amount
    FROM postings WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
), turnover AS (
    SELECT l.on_date, l.account_rk,
           CAST(sum(l.credit_amount) AS DECIMAL(23,8)) AS credit_amount,
           CAST(sum(l.debet_amount) AS DECIMAL(23,8)) AS debet_amount
    FROM legs l JOIN account_currency c ON c.account_rk = l.account_rk
    GROUP BY l.on_date, l.account_rk
), balance(on_date, account_rk, balance_out) AS (
    SELECT on_date, account_rk, CAST(balance_out AS DECIMAL(23,8))
    FROM snapshots WHERE on_date = DATE '2017-12-31'
    UNION ALL
    SELECT CAST(b.on_date + 1 AS DATE), b.account_rk,
           CAST(CASE v.char_type
                WHEN 'А' THEN coalesce(b.balance_out, 0) + coalesce(t.debet_amount, 0) - coalesce(t.credit_amount, 0)
                WHEN 'П' THEN coalesce(b.balance_out, 0) - coalesce(t.debet_amount, 0) + coalesce(t.credit_amount, 0)
           END AS DECIMAL(23,8))
    FROM balance b
    JOIN versions v ON v.account_rk = b.account_rk
                   AND CAST(b.on_date + 1 AS DATE) BETWEEN v.data_actual_date AND v.data_actual_end_date
    LEFT JOIN turnover t ON t.account_rk = b.account_rk AND t.on_date = CAST(b.on_date + 1 AS DATE)
    WHERE b.on_date < DATE '2018-01-31'
), opening AS (
    SELECT s.on_date, s.account_rk, CAST(s.balance_out AS DECIMAL(23,8)) AS balance_out,
           CAST(round(s.balance_out * coalesce(r.reduced_cource, 1), 8) AS DECIMAL(23,8)) AS balance_out_rub
    FROM snapshots s
    LEFT JOIN rates r ON r.currency_rk = s.currency_rk AND r.data_actual_date = s.on_date
    WHERE s.on_date = DATE '2017-12-31'
), daily AS (
    SELECT b.on_date, b.account_rk, b.balance_out,
           CAST(round(b.balance_out * coalesce(r.reduced_cource, 1), 8) AS DECIMAL(23,8)) AS balance_out_rub
    FROM balance b
    JOIN versions v ON v.account_rk = b.account_rk
                   AND b.on_date BETWEEN v.data_actual_date AND v.data_actual_end_date
    LEFT JOIN rates r ON r.currency_rk = v.currency_rk
                     AND b.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
    WHERE b.on_date > DATE '2017-12-31'
)
SELECT * FROM opening
UNION ALL
SELECT * FROM daily
