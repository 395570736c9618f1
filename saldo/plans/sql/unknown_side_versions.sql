-- Versions whose side is neither Cyrillic active nor passive, with their days in the span.
WITH acc_rows AS (
    SELECT *, row_number() OVER () AS rn FROM accounts
), versions AS (
    SELECT account_rk, data_actual_date,
           arg_min({'v': data_actual_end_date}, rn).v AS data_actual_end_date,
           arg_max({'v': char_type}, rn).v AS char_type
    FROM acc_rows GROUP BY account_rk, data_actual_date
)
SELECT account_rk, data_actual_date, data_actual_end_date, char_type,
       CAST(greatest(least(data_actual_end_date, DATE '2018-03-31')
                     - greatest(data_actual_date, DATE '2018-01-01') + 1, 0) AS BIGINT) AS days_in_span
FROM versions
WHERE char_type NOT IN ('А', 'П')
