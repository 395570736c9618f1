-- Daily rate calendar per currency with rates, 2017-12-31 to 2018-03-31.
WITH rate_rows AS (
    SELECT *, row_number() OVER () AS rn FROM exchange_rates
), rates AS (
    SELECT currency_rk, data_actual_date,
           arg_min({'v': data_actual_end_date}, rn).v AS data_actual_end_date,
           arg_max({'v': reduced_cource}, rn).v AS reduced_cource
    FROM rate_rows GROUP BY currency_rk, data_actual_date
), days AS (
    SELECT c.currency_rk, CAST(g.d AS DATE) AS on_date
    FROM (SELECT DISTINCT currency_rk FROM rates) c,
         generate_series(TIMESTAMP '2017-12-31', TIMESTAMP '2018-03-31', INTERVAL 1 DAY) g(d)
)
SELECT d.currency_rk, d.on_date,
       (SELECT r.reduced_cource FROM rates r
        WHERE r.currency_rk = d.currency_rk AND r.data_actual_date = d.on_date) AS exact_rate,
       CASE WHEN count(i.currency_rk) = 1 THEN max(i.reduced_cource) END AS interval_rate,
       count(i.currency_rk) AS intervals
FROM days d
LEFT JOIN rates i ON i.currency_rk = d.currency_rk
                 AND d.on_date BETWEEN i.data_actual_date AND i.data_actual_end_date
GROUP BY d.currency_rk, d.on_date
