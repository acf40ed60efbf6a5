"""tally: account-ledger analytics on Apache Spark.

Ingest, validate, post, audit and report deposits and withdrawals across many
accounts, in exact decimal money, as DataFrame and Structured Streaming jobs.
"""

__version__ = "0.1.0"
