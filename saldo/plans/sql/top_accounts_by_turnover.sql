-- Ten accounts with the largest rouble turnover per month, 2018-01 to 2018-03.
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
    SELECT oper_date AS on_date, credit_account_rk AS account_rk, credit_amount, CAST(NULL AS DECIMAL(23,8)) AS debet_amount
    FROM postings WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
    UNION ALL
    SELECT oper_date, debet_account_rk, CAST(NULL AS DECIMAL(23,8)), debet_amount
    FROM postings WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
), totals AS (
    SELECT on_date, account_rk, CAST(sum(credit_amount) AS DECIMAL(23,8)) AS c, CAST(sum(debet_amount) AS DECIMAL(23,8)) AS d
    FROM legs GROUP BY on_date, account_rk
), turnover AS (
    SELECT t.on_date, t.account_rk,
           CAST(round(t.c * coalesce(r.reduced_cource, 1), 8) AS DECIMAL(23,8)) AS c_rub,
           CAST(round(t.d * coalesce(r.reduced_cource, 1), 8) AS DECIMAL(23,8)) AS d_rub
    FROM totals t JOIN account_currency a ON a.account_rk = t.account_rk
    LEFT JOIN rates r ON r.currency_rk = a.currency_rk AND r.data_actual_date = t.on_date
), monthly AS (
    SELECT CAST(date_trunc('month', on_date) AS DATE) AS month_start, account_rk,
           CAST(sum(coalesce(d_rub, 0) + coalesce(c_rub, 0)) AS DECIMAL(38,8)) AS turnover_rub
    FROM turnover GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY turnover_rub DESC, account_rk) AS rank_no
    FROM monthly
)
SELECT month_start, CAST(rank_no AS INTEGER) AS rank_no, account_rk, turnover_rub
FROM ranked WHERE rank_no <= 10
