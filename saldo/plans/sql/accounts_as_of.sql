-- Account versions valid on 2018-02-15.
WITH acc_rows AS (
    SELECT *, row_number() OVER () AS rn FROM accounts
), versions AS (
    SELECT account_rk, data_actual_date,
           arg_min({'v': data_actual_end_date}, rn).v AS data_actual_end_date,
           arg_max({'n': account_number, 't': char_type, 'r': currency_rk, 'c': currency_code}, rn) AS u
    FROM acc_rows GROUP BY account_rk, data_actual_date
)
SELECT data_actual_date, data_actual_end_date, account_rk, u.n AS account_number, u.t AS char_type,
       u.r AS currency_rk, u.c AS currency_code
FROM versions
WHERE DATE '2018-02-15' BETWEEN data_actual_date AND data_actual_end_date
