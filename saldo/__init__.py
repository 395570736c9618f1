"""saldo: a bank-ledger warehouse on Spark.

Postings, balance snapshots, account and rate versions and the chart of
accounts go in; daily turnover and balance marts, the monthly Form 101 trial
balance, its CSV export and re-import, and an audit log of every step come out.
Every computation is a DataFrame plan over whole tables, so a date range is
one distributed job rather than a loop of per-day statements.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
