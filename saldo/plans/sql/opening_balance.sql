-- Opening balances: the snapshot of 2017-12-31 per account, converted at the rate
-- starting that day (or at 1).
WITH snap_rows AS (
    SELECT *, row_number() OVER () AS rn FROM balance_snapshots
), snapshots AS (
    SELECT on_date, account_rk,
           arg_min({'v': currency_rk}, rn).v AS currency_rk,
           arg_max({'v': balance_out}, rn).v AS balance_out
    FROM snap_rows GROUP BY on_date, account_rk
), rate_rows AS (
    SELECT *, row_number() OVER () AS rn FROM exchange_rates
), rates AS (
    SELECT currency_rk, data_actual_date, arg_max({'v': reduced_cource}, rn).v AS reduced_cource
    FROM rate_rows GROUP BY currency_rk, data_actual_date
)
SELECT s.on_date, s.account_rk, CAST(s.balance_out AS DECIMAL(23,8)) AS balance_out,
       CAST(round(s.balance_out * coalesce(r.reduced_cource, 1), 8) AS DECIMAL(23,8)) AS balance_out_rub
FROM snapshots s
LEFT JOIN rates r ON r.currency_rk = s.currency_rk AND r.data_actual_date = s.on_date
WHERE s.on_date = DATE '2017-12-31'
