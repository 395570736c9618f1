-- Snapshot accounts with no account version at all.
SELECT account_rk, count(*) AS snapshots, max(on_date) AS last_on_date
FROM balance_snapshots
WHERE account_rk NOT IN (SELECT account_rk FROM accounts)
GROUP BY account_rk
