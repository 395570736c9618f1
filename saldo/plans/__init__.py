"""Jobs: each reads a ledger folder, writes into a warehouse and returns its rows."""
