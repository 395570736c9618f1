-- Daily statement for January 2018 in account currency: previous balance, debit, credit, balance.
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
           arg_max({'v': account_number}, rn).v AS account_number,
           arg_max({'v': char_type}, rn).v AS char_type,
           arg_max({'v': currency_rk}, rn).v AS currency_rk,
           arg_max({'v': currency_code}, rn).v AS currency_code
    FROM acc_rows GROUP BY account_rk, data_actual_date
),
legs AS (
    SELECT oper_date AS on_date, credit_account_rk AS account_rk,
           credit_amount, CAST(NULL AS DECIMAL(23,8)) AS debet_amount
    FROM postings WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
    UNION ALL
    SELECT oper_date, debet_account_rk, CAST(NULL AS DECIMAL(23,8)), debet_amount
    FROM postings WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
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
),
balance(on_date, account_rk, balance_out) AS (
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
), balance_mart AS (
    SELECT b.on_date, b.account_rk, b.balance_out,
           CAST(round(b.balance_out * coalesce(
               CASE WHEN b.on_date = DATE '2017-12-31' THEN o.reduced_cource ELSE r.reduced_cource END, 1), 8)
               AS DECIMAL(23,8)) AS balance_out_rub
    FROM balance b
    LEFT JOIN snapshots s ON b.on_date = DATE '2017-12-31' AND s.on_date = b.on_date AND s.account_rk = b.account_rk
    LEFT JOIN rates o ON o.currency_rk = s.currency_rk AND o.data_actual_date = s.on_date
    LEFT JOIN versions v ON b.on_date > DATE '2017-12-31' AND v.account_rk = b.account_rk
                        AND b.on_date BETWEEN v.data_actual_date AND v.data_actual_end_date
    LEFT JOIN rates r ON r.currency_rk = v.currency_rk
                     AND b.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
)
SELECT b.on_date, b.account_rk, p.balance_out AS balance_in, t.debet_amount, t.credit_amount, b.balance_out
FROM balance b
JOIN balance p ON p.account_rk = b.account_rk AND p.on_date = CAST(b.on_date - 1 AS DATE)
LEFT JOIN turnover t ON t.account_rk = b.account_rk AND t.on_date = b.on_date
WHERE b.on_date >= DATE '2018-01-01'
