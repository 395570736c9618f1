-- One chart version per ledger account: latest starting by 2018-01-31, else the earliest.
WITH chart_rows AS (
    SELECT *, row_number() OVER () AS rn FROM ledger_accounts
), chart AS (
    SELECT ledger_account, start_date,
           arg_max({'chapter': chapter, 'chapter_name': chapter_name, 'section_number': section_number,
                    'section_name': section_name, 'subsection_name': subsection_name,
                    'ledger1_account': ledger1_account, 'ledger1_account_name': ledger1_account_name,
                    'ledger_account_name': ledger_account_name, 'characteristic': characteristic,
                    'end_date': end_date}, rn) AS v
    FROM chart_rows GROUP BY ledger_account, start_date
), picked AS (
    SELECT ledger_account,
           coalesce(arg_max({'s': start_date, 'v': v}, start_date) FILTER (WHERE start_date <= DATE '2018-01-31'),
                    arg_min({'s': start_date, 'v': v}, start_date)) AS p
    FROM chart GROUP BY ledger_account
)
SELECT p.v.chapter, p.v.chapter_name, p.v.section_number, p.v.section_name, p.v.subsection_name,
       p.v.ledger1_account, p.v.ledger1_account_name, ledger_account, p.v.ledger_account_name,
       p.v.characteristic, p.s AS start_date, p.v.end_date
FROM picked
