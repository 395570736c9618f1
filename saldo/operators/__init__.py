"""DataFrame-to-DataFrame operators of the ledger: turnover, balances, rates, versions, forms, checks."""
