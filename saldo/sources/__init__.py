"""Where ledger data comes from and goes to: detail tables, extract files, the warehouse, form files."""
