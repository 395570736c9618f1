-- Form 101 for January 2018 over the daily marts: per chapter, ledger account and
-- side, opening and closing rouble balances (only for accounts with both rows) and
-- rouble turnover, summed over rouble accounts, foreign-currency accounts and all.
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
), chart_rows AS (
    SELECT *, row_number() OVER () AS rn FROM ledger_accounts
), chart AS (
    SELECT ledger_account, start_date, arg_max({'v': chapter}, rn).v AS chapter
    FROM chart_rows GROUP BY ledger_account, start_date
), chart_pick AS (
    SELECT ledger_account,
           coalesce(arg_max({'v': chapter}, start_date) FILTER (WHERE start_date <= DATE '2018-01-31'),
                    arg_min({'v': chapter}, start_date)).v AS chapter
    FROM chart GROUP BY ledger_account
), account_pick AS (
    SELECT account_rk,
           coalesce(
             arg_max({'n': account_number, 't': char_type, 'c': currency_code}, data_actual_date)
               FILTER (WHERE data_actual_date <= DATE '2018-01-31'),
             arg_min({'n': account_number, 't': char_type, 'c': currency_code}, data_actual_date)) AS v
    FROM versions GROUP BY account_rk
), mapped AS (
    SELECT a.account_rk, c.chapter, CAST(substr(a.v.n, 1, 5) AS INTEGER) AS ledger_account,
           a.v.t AS char_type, a.v.c AS currency_code
    FROM account_pick a JOIN chart_pick c ON c.ledger_account = CAST(substr(a.v.n, 1, 5) AS INTEGER)
), legs AS (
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
    SELECT t.on_date, t.account_rk, t.credit_amount, t.debet_amount,
           CAST(round(t.credit_amount * coalesce(r.reduced_cource, 1), 8) AS DECIMAL(23,8)) AS credit_amount_rub,
           CAST(round(t.debet_amount * coalesce(r.reduced_cource, 1), 8) AS DECIMAL(23,8)) AS debet_amount_rub
    FROM totals t LEFT JOIN rates r ON r.currency_rk = t.currency_rk AND r.data_actual_date = t.on_date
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
), opening_rub AS (
    SELECT s.account_rk,
           CAST(round(s.balance_out * coalesce(r.reduced_cource, 1), 8) AS DECIMAL(23,8)) AS balance_in
    FROM snapshots s
    LEFT JOIN rates r ON r.currency_rk = s.currency_rk AND r.data_actual_date = s.on_date
    WHERE s.on_date = DATE '2017-12-31'
), closing_rub AS (
    SELECT b.account_rk,
           CAST(round(b.balance_out * coalesce(r.reduced_cource, 1), 8) AS DECIMAL(23,8)) AS balance_out
    FROM balance b
    JOIN versions v ON v.account_rk = b.account_rk
                   AND b.on_date BETWEEN v.data_actual_date AND v.data_actual_end_date
    LEFT JOIN rates r ON r.currency_rk = v.currency_rk
                     AND b.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
    WHERE b.on_date = DATE '2018-01-31'
), both_ends AS (
    SELECT o.account_rk, o.balance_in, c.balance_out
    FROM opening_rub o JOIN closing_rub c ON c.account_rk = o.account_rk
), turns AS (
    SELECT account_rk, sum(debet_amount_rub) AS turn_deb, sum(credit_amount_rub) AS turn_cre
    FROM turnover GROUP BY account_rk
), per_account AS (
    SELECT m.chapter, lpad(CAST(m.ledger_account AS VARCHAR), 5, '0') AS ledger_account,
           m.char_type AS characteristic, m.currency_code IN ('643', '810') AS rub,
           b.balance_in, b.balance_out, t.turn_deb, t.turn_cre
    FROM mapped m
    LEFT JOIN both_ends b ON b.account_rk = m.account_rk
    LEFT JOIN turns t ON t.account_rk = m.account_rk
)
SELECT DATE '2018-01-01' AS from_date, DATE '2018-01-31' AS to_date, chapter, ledger_account, characteristic,
       CAST(sum(balance_in) FILTER (WHERE rub) AS DECIMAL(23,8)) AS balance_in_rub,
       CAST(NULL AS DECIMAL(23,8)) AS r_balance_in_rub,
       CAST(sum(balance_in) FILTER (WHERE NOT rub) AS DECIMAL(23,8)) AS balance_in_val,
       CAST(NULL AS DECIMAL(23,8)) AS r_balance_in_val,
       CAST(sum(balance_in) AS DECIMAL(23,8)) AS balance_in_total,
       CAST(NULL AS DECIMAL(23,8)) AS r_balance_in_total,
       CAST(sum(turn_deb) FILTER (WHERE rub) AS DECIMAL(23,8)) AS turn_deb_rub,
       CAST(NULL AS DECIMAL(23,8)) AS r_turn_deb_rub,
       CAST(sum(turn_deb) FILTER (WHERE NOT rub) AS DECIMAL(23,8)) AS turn_deb_val,
       CAST(NULL AS DECIMAL(23,8)) AS r_turn_deb_val,
       CAST(sum(turn_deb) AS DECIMAL(23,8)) AS turn_deb_total,
       CAST(NULL AS DECIMAL(23,8)) AS r_turn_deb_total,
       CAST(sum(turn_cre) FILTER (WHERE rub) AS DECIMAL(23,8)) AS turn_cre_rub,
       CAST(NULL AS DECIMAL(23,8)) AS r_turn_cre_rub,
       CAST(sum(turn_cre) FILTER (WHERE NOT rub) AS DECIMAL(23,8)) AS turn_cre_val,
       CAST(NULL AS DECIMAL(23,8)) AS r_turn_cre_val,
       CAST(sum(turn_cre) AS DECIMAL(23,8)) AS turn_cre_total,
       CAST(NULL AS DECIMAL(23,8)) AS r_turn_cre_total,
       CAST(sum(balance_out) FILTER (WHERE rub) AS DECIMAL(23,8)) AS balance_out_rub,
       CAST(NULL AS DECIMAL(23,8)) AS r_balance_out_rub,
       CAST(sum(balance_out) FILTER (WHERE NOT rub) AS DECIMAL(23,8)) AS balance_out_val,
       CAST(NULL AS DECIMAL(23,8)) AS r_balance_out_val,
       CAST(sum(balance_out) AS DECIMAL(23,8)) AS balance_out_total
FROM per_account
GROUP BY chapter, ledger_account, characteristic
