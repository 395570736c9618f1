-- Pairs of versions of one account whose closed validity intervals share a day.
WITH acc_rows AS (
    SELECT *, row_number() OVER () AS rn FROM accounts
), versions AS (
    SELECT account_rk, data_actual_date AS s, arg_min({'v': data_actual_end_date}, rn).v AS e
    FROM acc_rows GROUP BY account_rk, data_actual_date
)
SELECT a.account_rk, a.s AS first_start, b.s AS second_start,
       b.s AS overlap_from, least(a.e, b.e) AS overlap_to
FROM versions a JOIN versions b ON a.account_rk = b.account_rk AND a.s < b.s AND b.s <= a.e AND b.s <= b.e
