-- Runs of days in the span on which a used currency with rates has no interval rate.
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
used AS (
    SELECT DISTINCT v.currency_rk FROM versions v
    WHERE v.data_actual_date <= DATE '2018-03-31' AND v.data_actual_end_date >= DATE '2018-01-01'
      AND v.data_actual_date <= v.data_actual_end_date
      AND v.currency_rk IN (SELECT currency_rk FROM rates)
), bare AS (
    SELECT u.currency_rk, CAST(g.d AS DATE) AS on_date
    FROM used u, generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2018-03-31', INTERVAL 1 DAY) g(d)
    WHERE NOT EXISTS (SELECT 1 FROM rates r WHERE r.currency_rk = u.currency_rk
                      AND CAST(g.d AS DATE) BETWEEN r.data_actual_date AND r.data_actual_end_date)
), islands AS (
    SELECT currency_rk, on_date,
           on_date - CAST(row_number() OVER (PARTITION BY currency_rk ORDER BY on_date) AS INTEGER) AS grp
    FROM bare
)
SELECT currency_rk, min(on_date) AS gap_from, max(on_date) AS gap_to, count(*) AS days
FROM islands GROUP BY currency_rk, grp
