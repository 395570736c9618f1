-- Late arrivals per operation day: lateness is the UTC arrival date minus the
-- operation day minus one.
SELECT oper_date,
       count(*) AS postings,
       count(*) FILTER (WHERE CAST(timezone('UTC', loaded_at) AS DATE) - oper_date - 1 > 0) AS late_postings,
       CAST(max(CAST(timezone('UTC', loaded_at) AS DATE) - oper_date - 1) AS INTEGER) AS max_lateness_days,
       CAST(sum(debet_amount) FILTER (WHERE CAST(timezone('UTC', loaded_at) AS DATE) - oper_date - 1 > 0)
            AS DECIMAL(38,8)) AS late_debet_amount
FROM postings
GROUP BY oper_date
