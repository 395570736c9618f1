-- Pairs of rate intervals of one currency (end date set) that share a day.
WITH rate_rows AS (
    SELECT *, row_number() OVER () AS rn FROM exchange_rates
), rates AS (
    SELECT currency_rk, data_actual_date AS s, arg_min({'v': data_actual_end_date}, rn).v AS e
    FROM rate_rows GROUP BY currency_rk, data_actual_date
)
SELECT a.currency_rk, a.s AS first_start, b.s AS second_start,
       b.s AS overlap_from, least(a.e, b.e) AS overlap_to
FROM rates a JOIN rates b ON a.currency_rk = b.currency_rk AND a.s < b.s AND b.s <= a.e AND b.s <= b.e
WHERE a.e IS NOT NULL AND b.e IS NOT NULL
