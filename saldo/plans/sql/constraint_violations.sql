-- Stored detail rows breaking not-null, text-length and primary-key rules.
WITH counts AS (
    SELECT 'postings' AS table_name, 'not_null' AS rule, 'oper_date' AS column_name, count(*) FILTER (WHERE oper_date IS NULL) AS violations FROM postings
    UNION ALL SELECT 'postings', 'not_null', 'credit_account_rk', count(*) FILTER (WHERE credit_account_rk IS NULL) FROM postings
    UNION ALL SELECT 'postings', 'not_null', 'debet_account_rk', count(*) FILTER (WHERE debet_account_rk IS NULL) FROM postings
    UNION ALL SELECT 'balance_snapshots', 'not_null', 'on_date', count(*) FILTER (WHERE on_date IS NULL) FROM balance_snapshots
    UNION ALL SELECT 'balance_snapshots', 'not_null', 'account_rk', count(*) FILTER (WHERE account_rk IS NULL) FROM balance_snapshots
    UNION ALL SELECT 'balance_snapshots', 'unique_key', 'on_date,account_rk', coalesce(sum(n), 0) FROM (SELECT count(*) n FROM balance_snapshots GROUP BY on_date, account_rk HAVING count(*) > 1)
    UNION ALL SELECT 'accounts', 'not_null', 'data_actual_date', count(*) FILTER (WHERE data_actual_date IS NULL) FROM accounts
    UNION ALL SELECT 'accounts', 'not_null', 'data_actual_end_date', count(*) FILTER (WHERE data_actual_end_date IS NULL) FROM accounts
    UNION ALL SELECT 'accounts', 'not_null', 'account_rk', count(*) FILTER (WHERE account_rk IS NULL) FROM accounts
    UNION ALL SELECT 'accounts', 'not_null', 'account_number', count(*) FILTER (WHERE account_number IS NULL) FROM accounts
    UNION ALL SELECT 'accounts', 'not_null', 'char_type', count(*) FILTER (WHERE char_type IS NULL) FROM accounts
    UNION ALL SELECT 'accounts', 'not_null', 'currency_rk', count(*) FILTER (WHERE currency_rk IS NULL) FROM accounts
    UNION ALL SELECT 'accounts', 'not_null', 'currency_code', count(*) FILTER (WHERE currency_code IS NULL) FROM accounts
    UNION ALL SELECT 'accounts', 'max_length', 'account_number', count(*) FILTER (WHERE length(account_number) > 20) FROM accounts
    UNION ALL SELECT 'accounts', 'max_length', 'char_type', count(*) FILTER (WHERE length(char_type) > 1) FROM accounts
    UNION ALL SELECT 'accounts', 'max_length', 'currency_code', count(*) FILTER (WHERE length(currency_code) > 3) FROM accounts
    UNION ALL SELECT 'accounts', 'unique_key', 'account_rk,data_actual_date', coalesce(sum(n), 0) FROM (SELECT count(*) n FROM accounts GROUP BY account_rk, data_actual_date HAVING count(*) > 1)
    UNION ALL SELECT 'currencies', 'not_null', 'currency_rk', count(*) FILTER (WHERE currency_rk IS NULL) FROM currencies
    UNION ALL SELECT 'currencies', 'not_null', 'data_actual_date', count(*) FILTER (WHERE data_actual_date IS NULL) FROM currencies
    UNION ALL SELECT 'currencies', 'max_length', 'currency_code', count(*) FILTER (WHERE length(currency_code) > 3) FROM currencies
    UNION ALL SELECT 'currencies', 'max_length', 'code_iso_char', count(*) FILTER (WHERE length(code_iso_char) > 3) FROM currencies
    UNION ALL SELECT 'currencies', 'unique_key', 'currency_rk,data_actual_date', coalesce(sum(n), 0) FROM (SELECT count(*) n FROM currencies GROUP BY currency_rk, data_actual_date HAVING count(*) > 1)
    UNION ALL SELECT 'exchange_rates', 'not_null', 'currency_rk', count(*) FILTER (WHERE currency_rk IS NULL) FROM exchange_rates
    UNION ALL SELECT 'exchange_rates', 'not_null', 'data_actual_date', count(*) FILTER (WHERE data_actual_date IS NULL) FROM exchange_rates
    UNION ALL SELECT 'exchange_rates', 'max_length', 'code_iso_num', count(*) FILTER (WHERE length(code_iso_num) > 3) FROM exchange_rates
    UNION ALL SELECT 'exchange_rates', 'unique_key', 'currency_rk,data_actual_date', coalesce(sum(n), 0) FROM (SELECT count(*) n FROM exchange_rates GROUP BY currency_rk, data_actual_date HAVING count(*) > 1)
    UNION ALL SELECT 'ledger_accounts', 'not_null', 'ledger_account', count(*) FILTER (WHERE ledger_account IS NULL) FROM ledger_accounts
    UNION ALL SELECT 'ledger_accounts', 'not_null', 'start_date', count(*) FILTER (WHERE start_date IS NULL) FROM ledger_accounts
    UNION ALL SELECT 'ledger_accounts', 'max_length', 'chapter', count(*) FILTER (WHERE length(chapter) > 1) FROM ledger_accounts
    UNION ALL SELECT 'ledger_accounts', 'max_length', 'chapter_name', count(*) FILTER (WHERE length(chapter_name) > 16) FROM ledger_accounts
    UNION ALL SELECT 'ledger_accounts', 'max_length', 'section_name', count(*) FILTER (WHERE length(section_name) > 22) FROM ledger_accounts
    UNION ALL SELECT 'ledger_accounts', 'max_length', 'subsection_name', count(*) FILTER (WHERE length(subsection_name) > 21) FROM ledger_accounts
    UNION ALL SELECT 'ledger_accounts', 'max_length', 'ledger1_account_name', count(*) FILTER (WHERE length(ledger1_account_name) > 47) FROM ledger_accounts
    UNION ALL SELECT 'ledger_accounts', 'max_length', 'ledger_account_name', count(*) FILTER (WHERE length(ledger_account_name) > 153) FROM ledger_accounts
    UNION ALL SELECT 'ledger_accounts', 'max_length', 'characteristic', count(*) FILTER (WHERE length(characteristic) > 1) FROM ledger_accounts
    UNION ALL SELECT 'ledger_accounts', 'unique_key', 'ledger_account,start_date', coalesce(sum(n), 0) FROM (SELECT count(*) n FROM ledger_accounts GROUP BY ledger_account, start_date HAVING count(*) > 1)
)
SELECT table_name, rule, column_name, CAST(violations AS BIGINT) AS violations FROM counts WHERE violations > 0
